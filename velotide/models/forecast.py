"""Next-hour net-flow forecaster: one regression forest over all stations.

The forest (200 trees, depth at most 12, every feature considered at each
split, seed 0) is fitted with MLlib on the train side of a global
chronological split and scored on the test side; it is never refitted on all
rows. Fitted pipelines are saved in the versioned model store.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.calendar import format_version, parse_utc
from velotide.models import store
from velotide.operators.features import FORECAST_FEATURES, TARGET, chronological_split

MODEL_NAME = "demand_forecast"
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)
DEFAULT_LOOKBACK_DAYS = 90


class EmptySplit(ValueError):
    """Raised when the training input or one side of the split is empty."""


def forest_pipeline(num_trees: int = 200, max_depth: int = 12, seed: int = 0,
                    max_bins: int = 32, max_memory_mb: int = 1024, cache_node_ids: bool = True):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all",
        maxBins=max_bins, maxMemoryInMB=max_memory_mb, cacheNodeIds=cache_node_ids)
    return Pipeline(stages=[assembler, forest])


def train_forecaster(complete: DataFrame, test_fraction: float = 0.2, **forest_args):
    """Fit on the train rows; returns (fitted pipeline, test predictions).

    Test predictions carry (station_id, target_ts, predicted_value). The split
    is exact and global (see ``chronological_split``); the split rows are
    cached because the fit reads the train side many times.
    """
    split = chronological_split(complete, test_fraction).withColumn(
        "label", F.col(TARGET).cast("double"))
    for c in FORECAST_FEATURES:
        split = split.withColumn(c, F.col(c).cast("double"))
    split = split.persist()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        split.unpersist()
        raise EmptySplit("the chronological split left an empty train or test side")
    model = forest_pipeline(**forest_args).fit(train)
    predictions = model.transform(test).select(
        "station_id", F.col("ts").alias("target_ts"),
        F.col("prediction").alias("predicted_value"))
    return model, predictions, split


def save_forecaster(spark, root: str, model, version: str, trained_until) -> str:
    path = store.model_path(root, MODEL_NAME, version)
    model.write().overwrite().save(path)
    store.register(spark, root, MODEL_NAME, version, trained_until)
    return path


def load_forecaster(spark, root: str, as_of=None):
    """(pipeline, version) of the newest forecaster trained on data up to ``as_of``."""
    from pyspark.ml import PipelineModel
    entry = store.latest_version(spark, root, MODEL_NAME, as_of)
    return PipelineModel.load(entry["path"]), entry["model_version"]


def score(model, features: DataFrame, version: str) -> DataFrame:
    """(station_id, target_ts, predicted_value, model_version) per feature row."""
    rows = features
    for c in FORECAST_FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    return model.transform(rows).select(
        "station_id", "target_ts", F.col("prediction").alias("predicted_value"),
        F.lit(version).alias("model_version"))


def version_for(as_of) -> str:
    return format_version(parse_utc(as_of))
