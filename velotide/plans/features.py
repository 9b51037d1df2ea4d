"""Feature plans: demand features, snapshot features, as-of lookups, metrics.

Each ``*_SQL`` constant is a DuckDB statement over the stored tables that
states what the plan of the same name returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.calendar import version_to_ts
from velotide.operators import asof
from velotide.operators import features as ops
from velotide.operators import reports as report_ops
from velotide.operators.merge import upsert
from velotide.plans.common import hourly_demand, stations, table
from velotide.plans.demand import HOURLY_DEMAND_CTE
from velotide.plans.reports import LATEST_VERSIONS_CTE
from velotide.schemas import MODEL_RUNS

FORECAST_MODEL = "demand_forecast"

DEMAND_FEATURES_CTE = f"""{HOURLY_DEMAND_CTE},
with_capacity AS (
  SELECT d.*, s.capacity FROM demand d JOIN station_registry s USING (station_id)
),
features AS (
  SELECT station_id, CAST(date AS TIMESTAMPTZ) + hour * INTERVAL 1 HOUR AS ts, date, hour,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
         capacity, departures, arrivals, net_flow
  FROM with_capacity
),
demand_features AS (
  SELECT *,
         lag(net_flow, 1) OVER w AS lag_1h, lag(net_flow, 24) OVER w AS lag_24h,
         lag(net_flow, 168) OVER w AS lag_168h,
         avg(net_flow) OVER (PARTITION BY station_id, hour, day_of_week ORDER BY ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS hist_avg_hour_dow
  FROM features WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
complete_cases AS (
  SELECT * FROM demand_features
  WHERE hour IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL
    AND capacity IS NOT NULL AND hist_avg_hour_dow IS NOT NULL AND lag_1h IS NOT NULL
    AND lag_24h IS NOT NULL AND lag_168h IS NOT NULL AND net_flow IS NOT NULL
)"""

DEMAND_WITH_CAPACITY_SQL = f"WITH {DEMAND_FEATURES_CTE} SELECT * FROM with_capacity"

DEMAND_LAGS_SQL = f"""WITH {DEMAND_FEATURES_CTE}
SELECT station_id, ts, net_flow, lag_1h, lag_24h, lag_168h FROM demand_features
"""

EXPANDING_PRIOR_MEAN_SQL = f"""WITH {HOURLY_DEMAND_CTE}
SELECT station_id, CAST(date AS TIMESTAMPTZ) + hour * INTERVAL 1 HOUR AS ts,
       avg(net_flow) OVER w AS prior_mean, count(net_flow) OVER w AS prior_rows
FROM demand
WINDOW w AS (PARTITION BY station_id, hour, isodow(date) ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_FEATURE_COLUMNS = ("station_id, ts, date, hour, day_of_week, is_weekend, capacity, departures, "
                    "arrivals, net_flow, lag_1h, lag_24h, lag_168h, hist_avg_hour_dow")

DEMAND_FEATURES_SQL = f"WITH {DEMAND_FEATURES_CTE} SELECT {_FEATURE_COLUMNS} FROM demand_features"

COMPLETE_CASES_SQL = f"WITH {DEMAND_FEATURES_CTE} SELECT {_FEATURE_COLUMNS} FROM complete_cases"

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {DEMAND_FEATURES_CTE},
ranked AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS k FROM complete_cases),
cut AS (
  SELECT min(ts) AS cutoff FROM ranked
  WHERE k = (SELECT CAST(floor(count(*) * CAST(1 - 0.2 AS DOUBLE)) AS BIGINT)
             FROM complete_cases)
)
SELECT station_id, ts, CASE WHEN ts < cutoff THEN 'train' ELSE 'test' END AS split, cutoff
FROM complete_cases, cut
"""

# Snapshots of the 30 days before 2025-01-01 00:00 UTC.
RECENT_SNAPSHOTS_CTE = """
recent AS (
  SELECT s.station_id, s.ts, s.num_bikes_available, s.num_docks_available, r.capacity
  FROM status_history s JOIN station_registry r USING (station_id)
  WHERE s.ts >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
),
anomaly AS (
  SELECT station_id, ts, num_bikes_available, capacity, hour(ts) AS hour,
         CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
         num_bikes_available / nullif(capacity, 0) AS occupancy_ratio,
         num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY ts)
           AS rate_of_change,
         avg(num_bikes_available) OVER (PARTITION BY station_id, hour(ts), isodow(ts) ORDER BY ts
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS hist_avg_hour_dow
  FROM recent
)"""

RECENT_SNAPSHOTS_SQL = f"WITH {RECENT_SNAPSHOTS_CTE} SELECT * FROM recent"

ANOMALY_FEATURES_SQL = f"""WITH {RECENT_SNAPSHOTS_CTE}
SELECT station_id, ts, num_bikes_available, capacity, CAST(hour AS INTEGER) AS hour, day_of_week,
       occupancy_ratio, CAST(rate_of_change AS INTEGER) AS rate_of_change, hist_avg_hour_dow,
       num_bikes_available - hist_avg_hour_dow AS deviation_from_hist_avg
FROM anomaly
"""

NEAREST_SNAPSHOT_SQL = """
WITH probes AS (
  SELECT generate_series AS probe_ts FROM generate_series(
    TIMESTAMPTZ '2024-12-01 00:00:00+00', TIMESTAMPTZ '2024-12-31 23:00:00+00', INTERVAL 1 HOUR)
)
SELECT p.probe_ts, s.station_id, s.ts, s.num_bikes_available
FROM probes p JOIN status_history s
  ON s.ts BETWEEN p.probe_ts - INTERVAL 20 MINUTE AND p.probe_ts + INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY p.probe_ts, s.station_id
                           ORDER BY abs(epoch_us(s.ts) - epoch_us(p.probe_ts)), s.ts) = 1
"""

FLOW_PROXY_SQL = """
WITH windows AS (
  SELECT generate_series AS window_start, generate_series + INTERVAL 1 HOUR AS window_end
  FROM generate_series(TIMESTAMPTZ '2024-12-30 00:00:00+00', TIMESTAMPTZ '2024-12-30 23:00:00+00',
                       INTERVAL 1 HOUR)
),
edges AS (SELECT window_start AS probe_ts FROM windows UNION SELECT window_end FROM windows),
near AS (
  SELECT p.probe_ts, s.station_id, s.num_bikes_available
  FROM edges p JOIN status_history s
    ON s.ts BETWEEN p.probe_ts - INTERVAL 20 MINUTE AND p.probe_ts + INTERVAL 20 MINUTE
  QUALIFY row_number() OVER (PARTITION BY p.probe_ts, s.station_id
                             ORDER BY abs(epoch_us(s.ts) - epoch_us(p.probe_ts)), s.ts) = 1
),
a AS (SELECT w.window_start, n.station_id, n.num_bikes_available AS start_bikes
      FROM windows w JOIN near n ON n.probe_ts = w.window_start),
b AS (SELECT w.window_start, n.station_id, n.num_bikes_available AS end_bikes
      FROM windows w JOIN near n ON n.probe_ts = w.window_end)
SELECT coalesce(a.window_start, b.window_start) AS window_start,
       coalesce(a.station_id, b.station_id) AS station_id, a.start_bikes, b.end_bikes,
       a.start_bikes - b.end_bikes AS flow
FROM a FULL OUTER JOIN b ON a.window_start = b.window_start AND a.station_id = b.station_id
"""

# as_of 2024-12-30 17:45 UTC; target hour 18:00 on a Monday.
LIVE_FEATURES_SQL = f"""WITH {HOURLY_DEMAND_CTE},
windows AS (
  SELECT * FROM (VALUES
    ('lag_1h', TIMESTAMPTZ '2024-12-30 17:00:00+00', TIMESTAMPTZ '2024-12-30 17:45:00+00'),
    ('lag_24h', TIMESTAMPTZ '2024-12-29 18:00:00+00', TIMESTAMPTZ '2024-12-29 19:00:00+00'),
    ('lag_168h', TIMESTAMPTZ '2024-12-23 18:00:00+00', TIMESTAMPTZ '2024-12-23 19:00:00+00'))
    AS t(lag, window_start, window_end)
),
past AS (SELECT * FROM status_history WHERE ts <= TIMESTAMPTZ '2024-12-30 17:45:00+00'),
edges AS (SELECT window_start AS probe_ts FROM windows UNION SELECT window_end FROM windows),
near AS (
  SELECT p.probe_ts, s.station_id, s.num_bikes_available
  FROM edges p JOIN past s
    ON s.ts BETWEEN p.probe_ts - INTERVAL 20 MINUTE AND p.probe_ts + INTERVAL 20 MINUTE
  QUALIFY row_number() OVER (PARTITION BY p.probe_ts, s.station_id
                             ORDER BY abs(epoch_us(s.ts) - epoch_us(p.probe_ts)), s.ts) = 1
),
lag_flows AS (
  SELECT w.lag, a.station_id, a.num_bikes_available - b.num_bikes_available AS flow
  FROM windows w JOIN near a ON a.probe_ts = w.window_start
  JOIN near b ON b.probe_ts = w.window_end AND b.station_id = a.station_id
),
slot AS (
  SELECT station_id, avg(net_flow) AS hist FROM demand
  WHERE hour = 18 AND isodow(date) = 1
    AND CAST(date AS TIMESTAMPTZ) + hour * INTERVAL 1 HOUR < TIMESTAMPTZ '2024-12-30 18:00:00+00'
  GROUP BY 1
)
SELECT s.station_id, TIMESTAMPTZ '2024-12-30 18:00:00+00' AS target_ts, s.capacity,
       18 AS hour, 0 AS day_of_week, 0 AS is_weekend,
       coalesce(h.hist, 0.0) AS hist_avg_hour_dow,
       coalesce((SELECT CAST(flow AS DOUBLE) FROM lag_flows f
                 WHERE f.station_id = s.station_id AND f.lag = 'lag_1h'), coalesce(h.hist, 0.0))
         AS lag_1h,
       coalesce((SELECT CAST(flow AS DOUBLE) FROM lag_flows f
                 WHERE f.station_id = s.station_id AND f.lag = 'lag_24h'), coalesce(h.hist, 0.0))
         AS lag_24h,
       coalesce((SELECT CAST(flow AS DOUBLE) FROM lag_flows f
                 WHERE f.station_id = s.station_id AND f.lag = 'lag_168h'), coalesce(h.hist, 0.0))
         AS lag_168h
FROM station_registry s LEFT JOIN slot h USING (station_id)
WHERE s.capacity IS NOT NULL
"""

FORECAST_METRICS_CTE = f"""{DEMAND_FEATURES_CTE},
metrics AS (
  SELECT p.model_version, count(*) AS n,
         avg(abs(p.predicted_value - c.net_flow)) AS mae,
         sqrt(avg((p.predicted_value - c.net_flow) ^ 2)) AS rmse,
         avg(abs(c.lag_168h - c.net_flow)) AS baseline_mae,
         sqrt(avg(CAST(c.lag_168h - c.net_flow AS DOUBLE) ^ 2)) AS baseline_rmse
  FROM forecast_history p JOIN complete_cases c
    ON c.station_id = p.station_id AND c.ts = p.target_ts
  GROUP BY p.model_version
),
runs AS (
  SELECT 'demand_forecast' AS model_name,
         CAST(strptime(model_version, '%Y%m%dT%H%M%SZ') AS TIMESTAMPTZ) AS run_ts,
         'mae' AS metric_name, mae AS metric_value, baseline_mae AS baseline_metric_value
  FROM metrics
  UNION ALL
  SELECT 'demand_forecast', CAST(strptime(model_version, '%Y%m%dT%H%M%SZ') AS TIMESTAMPTZ),
         'rmse', rmse, baseline_rmse
  FROM metrics
)"""

FORECAST_METRICS_SQL = f"WITH {FORECAST_METRICS_CTE} SELECT * FROM metrics"

LOG_MODEL_RUNS_SQL = f"WITH {FORECAST_METRICS_CTE} SELECT * FROM runs"

MODEL_RUN_HISTORY_SQL = f"""WITH {FORECAST_METRICS_CTE}
SELECT CAST(row_number() OVER (ORDER BY run_ts, metric_name) AS INTEGER) AS seq, run_ts,
       metric_name, metric_value, baseline_metric_value
FROM runs WHERE model_name = 'demand_forecast'
"""

REPORT_FACETS_SQL = f"""WITH {LATEST_VERSIONS_CTE}, {FORECAST_METRICS_CTE}
SELECT DISTINCT 'cluster_label' AS facet, cluster_label AS value FROM latest_clusters
  WHERE cluster_label IS NOT NULL
UNION SELECT DISTINCT 'risk_type', risk_type FROM latest_flags WHERE risk_type IS NOT NULL
UNION SELECT DISTINCT 'metric_name', metric_name FROM runs
  WHERE model_name = 'demand_forecast' AND metric_name IS NOT NULL
"""


def _with_capacity(spark, base_dir, as_of=ops.DEFAULT_AS_OF, lookback_days=None):
    return ops.demand_with_capacity(hourly_demand(spark, base_dir), stations(spark, base_dir),
                                    as_of, lookback_days)


def demand_with_capacity(spark: SparkSession, base_dir: str, as_of=ops.DEFAULT_AS_OF,
                         lookback_days: int | None = None) -> DataFrame:
    """Hourly demand rows with their station's capacity."""
    return _with_capacity(spark, base_dir, as_of, lookback_days)


def demand_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net flow of the 1st, 24th and 168th earlier active hour per station."""
    return ops.demand_lags(hourly_demand(spark, base_dir))


def expanding_prior_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean net flow of earlier rows of the same station, hour and weekday."""
    return ops.expanding_prior_mean(hourly_demand(spark, base_dir))


def demand_features(spark: SparkSession, base_dir: str, as_of=ops.DEFAULT_AS_OF,
                    lookback_days: int | None = None) -> DataFrame:
    """Forecasting feature rows for every station hour."""
    return ops.demand_features(_with_capacity(spark, base_dir, as_of, lookback_days))


def complete_cases(spark: SparkSession, base_dir: str, min_rows: int = 1) -> DataFrame:
    """Demand feature rows with every feature, target and baseline present."""
    return ops.complete_cases(demand_features(spark, base_dir), min_rows=min_rows)


def chronological_split(spark: SparkSession, base_dir: str,
                        test_fraction: float = 0.2) -> DataFrame:
    """Complete feature rows tagged train or test at one global time cutoff."""
    split = ops.chronological_split(complete_cases(spark, base_dir, min_rows=0), test_fraction)
    return split.select("station_id", "ts", "split", "cutoff")


def recent_snapshots(spark: SparkSession, base_dir: str, as_of=ops.DEFAULT_AS_OF,
                     lookback_days: int = 30) -> DataFrame:
    """Snapshots of the last days before ``as_of`` with station capacity."""
    return ops.recent_snapshots(table(spark, base_dir, "status_history"),
                                stations(spark, base_dir), as_of, lookback_days)


def anomaly_features(spark: SparkSession, base_dir: str, as_of=ops.DEFAULT_AS_OF,
                     lookback_days: int = 30) -> DataFrame:
    """Per-snapshot anomaly features over the recent snapshots."""
    return ops.anomaly_features(recent_snapshots(spark, base_dir, as_of, lookback_days))


def nearest_snapshot(spark: SparkSession, base_dir: str,
                     start=_dt.datetime(2024, 12, 1), end=_dt.datetime(2024, 12, 31, 23)) -> DataFrame:
    """Each station's closest snapshot to every hourly probe in a range."""
    return asof.nearest_snapshot(table(spark, base_dir, "status_history"),
                                 asof.hourly_probes(spark, start, end), probe_range=(start, end))


def flow_proxy(spark: SparkSession, base_dir: str, day=_dt.datetime(2024, 12, 30)) -> DataFrame:
    """Hourly flow proxy per station over the clock hours of one day."""
    first = _dt.datetime(day.year, day.month, day.day)
    return asof.flow_proxy(table(spark, base_dir, "status_history"),
                           asof.clock_hour_windows(spark, day),
                           probe_range=(first, first + _dt.timedelta(days=1)))


def live_features(spark: SparkSession, base_dir: str, as_of=asof.DEFAULT_AS_OF) -> DataFrame:
    """Next-hour forecasting features per station at ``as_of``."""
    return asof.live_features(spark, stations(spark, base_dir),
                              table(spark, base_dir, "status_history"),
                              hourly_demand(spark, base_dir), as_of)


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored forecast version, model and baseline errors."""
    return ops.forecast_metrics(table(spark, base_dir, "forecast_history"),
                                complete_cases(spark, base_dir, min_rows=0))


def runs_from_metrics(metrics: DataFrame, model_name: str = FORECAST_MODEL) -> DataFrame:
    """Long-form run rows (mae and rmse with baselines) from per-version metrics."""
    return metrics.select(
        F.lit(model_name).alias("model_name"), version_to_ts("model_version").alias("run_ts"),
        F.inline(F.array(
            F.struct(F.lit("mae").alias("metric_name"), F.col("mae").alias("metric_value"),
                     F.col("baseline_mae").alias("baseline_metric_value")),
            F.struct(F.lit("rmse").alias("metric_name"), F.col("rmse").alias("metric_value"),
                     F.col("baseline_rmse").alias("baseline_metric_value")))))


def log_model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run metrics of every stored forecast version upserted into an empty log."""
    target = spark.createDataFrame([], MODEL_RUNS)
    return upsert(target, runs_from_metrics(forecast_metrics(spark, base_dir)),
                  ["model_name", "run_ts", "metric_name"])


def model_run_history(spark: SparkSession, base_dir: str,
                      model_name: str = FORECAST_MODEL, metric_name: str | None = None):
    """The forecaster's logged metrics in run order."""
    return report_ops.model_run_history(log_model_runs(spark, base_dir), model_name, metric_name)


def report_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct report filter values: labels, risk types, metric names."""
    return report_ops.report_facets(table(spark, base_dir, "station_groups"),
                                    table(spark, base_dir, "risk_flags"),
                                    log_model_runs(spark, base_dir))
