"""Versioned model store.

Every fitted model is saved under ``<store>/<model_name>/<version>`` and
recorded in a Parquet registry table ``<store>/_registry`` with the time its
training data ends. Loading picks, through that registry, the newest version
whose training data ends no later than the scoring time, so a replayed past
``as_of`` never scores with a model that saw later data.

The store lives in the cluster's shared folder (``spark.checkpoint.dir``), namespaced by the input folder the models were
trained from.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotide.functions.calendar import parse_utc, ts_literal
from velotide.operators.merge import upsert
from velotide.session import shared_dir
from velotide.sources.store import read_if_exists
from velotide.sources.swap import SwapTable

REGISTRY_SCHEMA = ("model_name string, model_version string, path string, "
                   "trained_until timestamp, saved_at timestamp")


class NoModel(LookupError):
    """Raised when no saved model qualifies."""


def input_tag(base_dir: str) -> str:
    """A short stable tag naming the input folder models and state came from."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def store_root(spark: SparkSession, base_dir: str) -> str:
    """The model store for models trained from the tables under ``base_dir``."""
    return f"{shared_dir(spark)}/velotide-models/{input_tag(base_dir)}"


def model_path(root: str, model_name: str, version: str) -> str:
    return f"{root}/{model_name}/{version}"


def register(spark: SparkSession, root: str, model_name: str, version: str,
             trained_until) -> None:
    """Append a registry row for a saved model version."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame(
        [(model_name, version, model_path(root, model_name, version), parse_utc(trained_until),
          now)], REGISTRY_SCHEMA)
    row.write.mode("append").parquet(f"{root}/_registry")


def registry(spark: SparkSession, root: str) -> DataFrame:
    stored = read_if_exists(spark, f"{root}/_registry", REGISTRY_SCHEMA)
    return spark.createDataFrame([], REGISTRY_SCHEMA) if stored is None else stored


def latest_version(spark: SparkSession, root: str, model_name: str, as_of=None) -> dict:
    """The newest registered version of ``model_name`` trained on data up to
    ``as_of`` (any, when ``as_of`` is None); raises NoModel when none."""
    rows = registry(spark, root).where(F.col("model_name") == model_name)
    if as_of is not None:
        rows = rows.where(F.col("trained_until") <= ts_literal(parse_utc(as_of)))
    best = rows.agg(F.max_by(F.struct("model_version", "path", "trained_until"),
                             F.struct("model_version", "saved_at")).alias("m")).first()
    if best is None or best["m"] is None:
        raise NoModel(f"no saved {model_name} model" +
                      (f" trained on data up to {as_of}" if as_of is not None else ""))
    return best["m"].asDict()


RUNS_SCHEMA = ("model_name string, run_ts timestamp, metric_name string, metric_value double, "
               "baseline_metric_value double")


def log_runs(root: str, runs: DataFrame) -> None:
    """Append run-metric rows, with the time of writing, to the store's run log
    (``<store>/_runs``)."""
    runs.select("model_name", "run_ts", "metric_name", "metric_value",
                "baseline_metric_value", F.current_timestamp().alias("logged_at")).write.mode("append").parquet(f"{root}/_runs")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log as a table: the last logged row per (model, run, metric)."""
    logged = read_if_exists(spark, f"{root}/_runs", f"{RUNS_SCHEMA}, logged_at timestamp")
    if logged is None:
        return spark.createDataFrame([], RUNS_SCHEMA)
    return (logged.groupBy("model_name", "run_ts", "metric_name")
            .agg(F.max_by(F.struct("metric_value", "baseline_metric_value"), "logged_at").alias("last"))
            .select("model_name", "run_ts", "metric_name", "last.*"))


def outputs(spark: SparkSession, root: str, name: str, schema: StructType) -> SwapTable:
    """A stored table of model outputs, in one partition per model version."""
    return SwapTable(spark, f"{root}/_outputs/{name}", schema, F.col("model_version"))


def merge_output(spark: SparkSession, root: str, name: str, batch: DataFrame, keys: Sequence[str]) -> None:
    """Merge a run's outputs into the stored table; other versions aren't touched."""
    batch = batch.checkpoint()  # read several times below, and its plan can be long
    table = outputs(spark, root, name, batch.schema)
    versions = table.parts(batch)
    if versions:
        table.replace(upsert(table.read(versions), batch, keys))
