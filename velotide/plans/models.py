"""Model plans: anomaly scoring, station clustering, demand forecasting, and
the daily jobs that store their outputs under one run version.

Each ``*_SQL`` constant is a DuckDB statement that states what the plan of the
same name returns, for the deterministic steps (flags from a given score,
standardisation, silhouette of stored clusters, cluster labels).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.calendar import format_version, parse_utc, ts_literal
from velotide.models import clustering, forecast, isolation, store
from velotide.operators import asof
from velotide.operators import features as feature_ops
from velotide.operators import reports as report_ops
from velotide.operators.merge import upsert
from velotide.plans.common import hourly_demand, stations, table
from velotide.plans.demand import USAGE_FEATURES_CTE, usage_feature_table
from velotide.plans.features import runs_from_metrics
from velotide.plans.reports import LATEST_VERSIONS_CTE
from velotide.schemas import MODEL_RUNS

RUN_AS_OF = _dt.datetime(2025, 1, 1)
RUN_VERSION = format_version(RUN_AS_OF)
ANOMALY_MODEL = "anomaly_detection"
CLUSTER_MODEL = "station_clustering"
FLAG_KEY = ["station_id", "ts", "risk_type", "model_version"]
CLUSTER_KEY = ["station_id", "model_version"]
PREDICTION_KEY = ["station_id", "target_ts", "model_version"]
RUN_KEY = ["model_name", "run_ts", "metric_name"]

# Usage features, standardised by population mean and deviation.
STANDARDIZED_CTE = """
complete AS (
  SELECT * FROM usage WHERE avg_trips_per_day IS NOT NULL AND weekday_weekend_ratio IS NOT NULL
    AND peak_hour IS NOT NULL AND avg_trip_duration_min IS NOT NULL
    AND net_flow_variance IS NOT NULL
),
stats AS (
  SELECT avg(avg_trips_per_day) AS m1, stddev_pop(avg_trips_per_day) AS s1,
         avg(weekday_weekend_ratio) AS m2, stddev_pop(weekday_weekend_ratio) AS s2,
         avg(peak_hour) AS m3, stddev_pop(peak_hour) AS s3,
         avg(avg_trip_duration_min) AS m4, stddev_pop(avg_trip_duration_min) AS s4,
         avg(net_flow_variance) AS m5, stddev_pop(net_flow_variance) AS s5
  FROM complete
),
z AS (
  SELECT station_id,
         CASE WHEN s1 > 0 THEN (avg_trips_per_day - m1) / s1 ELSE 0 END AS avg_trips_per_day,
         CASE WHEN s2 > 0 THEN (weekday_weekend_ratio - m2) / s2 ELSE 0 END AS weekday_weekend_ratio,
         CASE WHEN s3 > 0 THEN (peak_hour - m3) / s3 ELSE 0 END AS peak_hour,
         CASE WHEN s4 > 0 THEN (avg_trip_duration_min - m4) / s4 ELSE 0 END AS avg_trip_duration_min,
         CASE WHEN s5 > 0 THEN (net_flow_variance - m5) / s5 ELSE 0 END AS net_flow_variance
  FROM complete, stats
)"""


STANDARDIZE_FEATURES_SQL = f"WITH {USAGE_FEATURES_CTE}, {STANDARDIZED_CTE} SELECT * FROM z"

SILHOUETTE_SQL = f"""WITH {USAGE_FEATURES_CTE}, {STANDARDIZED_CTE}, {LATEST_VERSIONS_CTE},
pts AS (SELECT z.*, c.cluster_id FROM z JOIN latest_clusters c USING (station_id)),
pairs AS (
  SELECT p.station_id, p.cluster_id AS own, q.cluster_id AS other,
         sqrt((p.avg_trips_per_day - q.avg_trips_per_day) ^ 2
              + (p.weekday_weekend_ratio - q.weekday_weekend_ratio) ^ 2
              + (p.peak_hour - q.peak_hour) ^ 2
              + (p.avg_trip_duration_min - q.avg_trip_duration_min) ^ 2
              + (p.net_flow_variance - q.net_flow_variance) ^ 2) AS d
  FROM pts p JOIN pts q ON p.station_id <> q.station_id
),
sizes AS (SELECT cluster_id, count(*) AS n FROM pts GROUP BY 1),
per_cluster AS (
  SELECT station_id, own, other, sum(d) AS total FROM pairs GROUP BY 1, 2, 3
),
ab AS (
  SELECT p.station_id, p.cluster_id,
         (SELECT s.n FROM sizes s WHERE s.cluster_id = p.cluster_id) AS own_n,
         coalesce((SELECT pc.total FROM per_cluster pc WHERE pc.station_id = p.station_id
                   AND pc.other = p.cluster_id), 0) AS own_total,
         (SELECT min(pc.total / s.n) FROM per_cluster pc JOIN sizes s ON s.cluster_id = pc.other
          WHERE pc.station_id = p.station_id AND pc.other <> p.cluster_id) AS b
  FROM pts p
),
vals AS (
  SELECT CASE WHEN own_n <= 1 THEN 0.0
              WHEN greatest(own_total / (own_n - 1), b) = 0 THEN 0.0
              ELSE (b - own_total / (own_n - 1)) / greatest(own_total / (own_n - 1), b) END AS s
  FROM ab
)
SELECT avg(s) AS silhouette_score, count(*) AS n,
       CAST((SELECT count(DISTINCT cluster_id) FROM pts) AS INTEGER) AS clusters
FROM vals
"""

LABEL_CLUSTERS_SQL = f"""WITH {USAGE_FEATURES_CTE}, {STANDARDIZED_CTE}, {LATEST_VERSIONS_CTE},
centres AS (
  SELECT c.cluster_id, count(*) AS members, avg(u.avg_trips_per_day) AS avg_trips_per_day,
         avg(u.weekday_weekend_ratio) AS weekday_weekend_ratio
  FROM complete u JOIN latest_clusters c USING (station_id) GROUP BY c.cluster_id
)
SELECT cluster_id, members, avg_trips_per_day, weekday_weekend_ratio,
       CASE WHEN weekday_weekend_ratio > 1.3 AND avg_trips_per_day > 0 THEN 'commuter hub'
            WHEN weekday_weekend_ratio < 0.8 THEN 'leisure / weekend'
            ELSE 'balanced / mixed' END AS cluster_label
FROM centres
"""


# Anomaly model --------------------------------------------------------------

def complete_anomaly_rows(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF,
                          lookback_days: int = 30) -> DataFrame:
    snaps = feature_ops.recent_snapshots(table(spark, base_dir, "status_history"),
                                         stations(spark, base_dir), as_of, lookback_days)
    return feature_ops.anomaly_features(snaps).na.drop(subset=feature_ops.ANOMALY_FEATURES)


def _fit_and_score(rows: DataFrame, num_trees: int = 200):
    trees, m = isolation.fit_isolation_forest(rows, feature_ops.ANOMALY_FEATURES,
                                              ["station_id", "ts"], num_trees=num_trees)
    trees = trees.persist()
    scored = isolation.score_isolation_forest(
        rows, trees, m, feature_ops.ANOMALY_FEATURES,
        ["station_id", "ts", "deviation_from_hist_avg"])
    return trees, m, scored.persist()  # scored once, however often it is read


def isolation_forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest decision per complete anomaly feature row."""
    # The fit reads its rows three times (count, per-tree sample, scoring).
    rows = complete_anomaly_rows(spark, base_dir).persist()
    _, _, scored = _fit_and_score(rows)
    return scored.select("station_id", "ts", "decision", "is_outlier")


def anomaly_flag_batch(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF,
                       lookback_days: int = 30) -> DataFrame:
    """Fit and score the forest, save it under the run version, and return
    the run's flags (no metrics are logged for this model)."""
    version = format_version(as_of)
    rows = complete_anomaly_rows(spark, base_dir, as_of, lookback_days).persist()
    trees, m, scored = _fit_and_score(rows)
    root = store.store_root(spark, base_dir)
    trees.withColumn("m", F.lit(m)).write.mode("overwrite").parquet(
        store.model_path(root, ANOMALY_MODEL, version))
    store.register(spark, root, ANOMALY_MODEL, version, as_of)
    return isolation.flags_from_scores(scored, version)


def daily_anomaly_scoring(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF,
                          lookback_days: int = 30) -> DataFrame:
    """Daily job: the flag table after upserting the run's flags."""
    flags = anomaly_flag_batch(spark, base_dir, as_of, lookback_days)
    return upsert(table(spark, base_dir, "risk_flags"), flags, FLAG_KEY)


# Clustering -----------------------------------------------------------------

def _usage_complete(spark, base_dir):
    return clustering.complete_usage_rows(usage_feature_table(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of the five usage features."""
    rows = _usage_complete(spark, base_dir)
    return clustering.standardize(rows, clustering.standardization_stats(rows))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of the stored latest clustering over standardised features."""
    z = standardize_features(spark, base_dir)
    latest = report_ops.latest_clusters(table(spark, base_dir, "station_groups"))
    points = z.join(latest.select("station_id", "cluster_id"), "station_id")
    return clustering.silhouette_score(points)


def label_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name each stored latest cluster from its raw-unit centre."""
    latest = report_ops.latest_clusters(table(spark, base_dir, "station_groups"))
    return clustering.label_clusters(_usage_complete(spark, base_dir), latest)


def _cluster(spark, base_dir, **kwargs):
    rows = _usage_complete(spark, base_dir).checkpoint()
    stats = clustering.standardization_stats(rows).persist()
    z = clustering.standardize(rows, stats)
    return clustering.cluster_stations(z, rows, **kwargs), stats


def cluster_stations(spark: SparkSession, base_dir: str,
                     model_version: str = RUN_VERSION) -> DataFrame:
    """Usage archetypes by k-means with k chosen by silhouette, merged into the stored
    clusters of the version; the silhouette is logged."""
    batch = cluster_batch(spark, base_dir, parse_utc(model_version)).persist()
    store.merge_output(spark, store.store_root(spark, base_dir), "station_clusters", batch, CLUSTER_KEY)
    return batch.drop("computed_at")


def cluster_batch(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Cluster, save scaler statistics, centres and labels under the run
    version, log the silhouette, and return the run's cluster rows."""
    version = format_version(as_of)
    result, stats = _cluster(spark, base_dir)
    root = store.store_root(spark, base_dir)
    path = store.model_path(root, CLUSTER_MODEL, version)
    stats.write.mode("overwrite").parquet(f"{path}/scaler")
    result["labels"].write.mode("overwrite").parquet(f"{path}/centres")
    store.register(spark, root, CLUSTER_MODEL, version, as_of)
    store.log_runs(root, clustering_run_rows(spark, result["silhouette"], as_of))
    return result["assignments"].select(
        "station_id", "cluster_id", "cluster_label", F.lit(version).alias("model_version"),
        ts_literal(parse_utc(as_of)).alias("computed_at"))


def daily_station_clustering(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Daily job: the cluster table after upserting the run's clusters."""
    batch = cluster_batch(spark, base_dir, as_of)
    return upsert(table(spark, base_dir, "station_groups"), batch, CLUSTER_KEY)


def clustering_run_rows(spark, silhouette_value: float, as_of) -> DataFrame:
    return spark.createDataFrame(
        [(CLUSTER_MODEL, parse_utc(as_of), "silhouette_score", float(silhouette_value), None)],
        MODEL_RUNS)


# Jobs read all trips that had happened at their ``as_of``.
FIRST_TRIP = _dt.datetime(1970, 1, 1)

# Forecasting ----------------------------------------------------------------

def forecast_training_rows(spark: SparkSession, base_dir: str, as_of,
                           lookback_days: int | None = forecast.DEFAULT_LOOKBACK_DAYS):
    """Complete feature rows of the lookback window before ``as_of``, cached: the row-count
    guard, the split cutoff and the forest fit all read them."""
    rows = feature_ops.demand_with_capacity(hourly_demand(spark, base_dir, FIRST_TRIP, as_of),
                                            stations(spark, base_dir), as_of, lookback_days)
    complete = feature_ops.demand_features(rows).na.drop(
        subset=feature_ops.FORECAST_FEATURES + [feature_ops.TARGET]).persist()
    return feature_ops.complete_cases(complete)


def fit_forecaster(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF,
                   lookback_days: int | None = forecast.DEFAULT_LOOKBACK_DAYS):
    """Train, save under the version of ``as_of``; returns (model, predictions, split)."""
    version = format_version(as_of)
    complete = forecast_training_rows(spark, base_dir, as_of, lookback_days)
    model, predictions, split = forecast.train_forecaster(complete)
    forecast.save_forecaster(spark, store.store_root(spark, base_dir), model, version, as_of)
    return model, predictions.withColumn("model_version", F.lit(version)), split


def ensure_forecaster(spark: SparkSession, base_dir: str, as_of):
    """(model, version) of the saved forecaster of ``as_of``'s version,
    trained now (and returned without a reload) if missing.

    The store is namespaced by input folder and the version encodes the
    training cut-off, so a stored model of this version was trained on the
    same rows.
    """
    root = store.store_root(spark, base_dir)
    version = format_version(as_of)
    try:
        entry = store.latest_version(spark, root, forecast.MODEL_NAME, as_of)
        if entry["model_version"] == version:
            from pyspark.ml import PipelineModel
            return PipelineModel.load(entry["path"]), version
    except store.NoModel:
        pass
    model, _, _ = fit_forecaster(spark, base_dir, as_of)
    return model, version


def newest_forecaster(spark: SparkSession, base_dir: str, as_of, known=None):
    """The newest stored forecaster trained up to ``as_of``; ``known`` is a
    (model, version) already in memory, used when it is that newest one."""
    entry = store.latest_version(spark, store.store_root(spark, base_dir), forecast.MODEL_NAME,
                                 as_of)
    if known is not None and known[1] == entry["model_version"]:
        return known
    from pyspark.ml import PipelineModel
    return PipelineModel.load(entry["path"]), entry["model_version"]


def _forecast_runs(predictions: DataFrame, split: DataFrame, as_of) -> DataFrame:
    test = split.where(F.col("split") == "test").select(
        "station_id", "ts", "net_flow", "lag_168h")
    metrics = feature_ops.forecast_metrics(predictions, test)
    return runs_from_metrics(metrics).withColumn("run_ts", ts_literal(parse_utc(as_of)))


def train_demand_forecast(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Fit the forecast forest, log its errors beside the baseline's, predict every
    test hour's net flow, and merge that into the stored predictions."""
    _, predictions, split = fit_forecaster(spark, base_dir, as_of)
    predictions = predictions.persist()
    store.log_runs(store.store_root(spark, base_dir), _forecast_runs(predictions, split, as_of))
    found = predictions.select("station_id", "target_ts", "predicted_value", "model_version")
    store.merge_output(spark, store.store_root(spark, base_dir), "model_predictions",
                       found.withColumn("generated_at", ts_literal(parse_utc(as_of))), PREDICTION_KEY)
    return found


LIVE_MODEL_AS_OF = _dt.datetime(2024, 12, 30)


def predict_live(spark: SparkSession, base_dir: str, as_of=asof.DEFAULT_AS_OF,
                 model_as_of=LIVE_MODEL_AS_OF) -> DataFrame:
    """Score every station's next-hour features with the newest forecaster
    trained on data up to ``as_of`` (trained at ``model_as_of`` if missing)."""
    known = ensure_forecaster(spark, base_dir, model_as_of)
    model, version = newest_forecaster(spark, base_dir, as_of, known)
    features = asof.live_features(spark, stations(spark, base_dir),
                                  table(spark, base_dir, "status_history"),
                                  hourly_demand(spark, base_dir, FIRST_TRIP, as_of), as_of)
    return forecast.score(model, features, version)


def versioned_models(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Save a forecaster under its version in a new store, reload the newest one, and list
    the registry with the version that was reloaded."""
    root = f"{store.store_root(spark, base_dir)}/listed-{uuid.uuid4().hex}"
    model, _, _ = forecast.train_forecaster(forecast_training_rows(spark, base_dir, as_of))
    forecast.save_forecaster(spark, root, model, format_version(as_of), as_of)
    _, loaded = forecast.load_forecaster(spark, root)
    return (store.registry(spark, root)
            .select("model_name", "model_version", "trained_until", "path")
            .withColumn("reloaded", F.col("model_version") == loaded))


def training_run(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> dict:
    """Readiness gate, then the forecast, anomaly flags and clusters under one
    version. Returns the run's batches: ``predictions`` (test hours),
    ``flags``, ``clusters`` and ``runs`` (metrics, also appended to the model
    store's run log), plus ``version``."""
    from velotide.operators.quality import NotReady, upstream_readiness
    from velotide.plans.common import trips
    gate = upstream_readiness(table(spark, base_dir, "status_history"), trips(spark, base_dir),
                              as_of).first()
    if not gate["ready"]:
        raise NotReady(f"upstream data not ready at {as_of}: {gate.asDict()}")
    version = gate["model_version"]
    _, predictions, split = fit_forecaster(spark, base_dir, as_of)
    predictions = predictions.persist()
    runs = _forecast_runs(predictions, split, as_of)
    flags = anomaly_flag_batch(spark, base_dir, as_of).persist()
    clusters = cluster_batch(spark, base_dir, as_of).persist()
    silhouette_rows = store.run_log(spark, store.store_root(spark, base_dir)).where(
        (F.col("model_name") == CLUSTER_MODEL) & (F.col("run_ts") == ts_literal(parse_utc(as_of))))
    log = upsert(spark.createDataFrame([], MODEL_RUNS), runs.unionByName(silhouette_rows),
                 RUN_KEY).persist()
    store.log_runs(store.store_root(spark, base_dir), runs)
    return {"version": version, "predictions": predictions, "flags": flags,
            "clusters": clusters, "runs": log}


def daily_model_training(spark: SparkSession, base_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Daily job: readiness gate, then the forecast, anomaly flags and station
    clusters under one version; returns the run-log rows written by this run."""
    run = training_run(spark, base_dir, as_of)
    return run["runs"].withColumn("model_version", F.lit(run["version"]))
