"""Report plans over stored snapshots, stations and model outputs.

Each ``*_SQL`` constant is a DuckDB statement over the stored tables that
states what the plan of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import demand as demand_ops
from velotide.operators import reports as ops
from velotide.plans.common import hourly_demand, stations, table
from velotide.plans.demand import ACTIVE_DAYS_CTE, HOURLY_DEMAND_CTE

# Latest version per output, and the rows of that version.
LATEST_VERSIONS_CTE = """
v_pred AS (SELECT arg_max(model_version, (generated_at, model_version)) AS model_version,
                  max(generated_at) AS newest_at FROM forecast_history),
v_flag AS (SELECT arg_max(model_version, (ts, model_version)) AS model_version,
                  max(ts) AS newest_at FROM risk_flags),
v_clus AS (SELECT arg_max(model_version, (computed_at, model_version)) AS model_version,
                  max(computed_at) AS newest_at FROM station_groups),
latest_predictions AS (SELECT * FROM forecast_history
                       WHERE model_version = (SELECT model_version FROM v_pred)),
latest_clusters AS (SELECT * FROM station_groups
                    WHERE model_version = (SELECT model_version FROM v_clus)),
latest_flags AS (
  SELECT station_id, ts, risk_type, severity_score, model_version FROM risk_flags
  WHERE model_version = (SELECT model_version FROM v_flag)
  QUALIFY row_number() OVER (PARTITION BY station_id
                             ORDER BY ts DESC, severity_score DESC, risk_type) = 1
),
latest_status AS (
  SELECT * FROM status_history
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) = 1
),
located AS (SELECT station_id, short_name, name, lat, lon, capacity FROM station_registry
            WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

LATEST_MODEL_VERSION_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT 'predictions' AS output, * FROM v_pred
UNION ALL SELECT 'flags', * FROM v_flag
UNION ALL SELECT 'clusters', * FROM v_clus
"""

LATEST_PREDICTIONS_SQL = f"WITH {LATEST_VERSIONS_CTE} SELECT * FROM latest_predictions"
LATEST_CLUSTERS_SQL = f"WITH {LATEST_VERSIONS_CTE} SELECT * FROM latest_clusters"
LATEST_ANOMALY_FLAGS_SQL = f"WITH {LATEST_VERSIONS_CTE} SELECT * FROM latest_flags"
LATEST_STATUS_SQL = f"WITH {LATEST_VERSIONS_CTE} SELECT * FROM latest_status"
LOCATED_STATIONS_SQL = f"WITH {LATEST_VERSIONS_CTE} SELECT * FROM located"

NETWORK_SUMMARY_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT (SELECT max(ts) FROM status_history) AS latest_snapshot,
       count(*) AS located_stations,
       coalesce(avg(lat), 40.73) AS center_lat, coalesce(avg(lon), -73.99) AS center_lon
FROM located
"""

STATION_PREDICTIONS_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY target_ts) AS INTEGER) AS seq,
       target_ts, predicted_value, model_version
FROM latest_predictions
"""

ANOMALY_HISTORY_SQL = """
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY ts, risk_type, model_version)
            AS INTEGER) AS seq,
       ts, risk_type, severity_score, model_version
FROM risk_flags
"""

# Default as_of 2024-12-30 12:00 UTC.
SPLIT_CTE = f"""{LATEST_VERSIONS_CTE},
tagged AS (
  SELECT station_id, target_ts, predicted_value, model_version,
         CASE WHEN target_ts > TIMESTAMPTZ '2024-12-30 12:00:00+00' THEN 'live'
              ELSE 'backtest' END AS kind
  FROM latest_predictions
),
split AS (
  SELECT t.*, coalesce(t.kind = 'live' AND t.target_ts = m.last_live, false) AS headline
  FROM tagged t LEFT JOIN (SELECT station_id, max(target_ts) AS last_live FROM tagged
                           WHERE kind = 'live' GROUP BY 1) m USING (station_id)
)"""

SPLIT_LIVE_BACKTEST_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

CARD_CTE = f"""{SPLIT_CTE},
card AS (
  SELECT c.name, c.station_id, s.num_bikes_available, s.num_docks_available,
         s.ts AS reported_at, l.cluster_label
  FROM (SELECT name, min(station_id) AS station_id FROM station_registry
        WHERE name IS NOT NULL GROUP BY name) c
  LEFT JOIN latest_status s USING (station_id)
  LEFT JOIN latest_clusters l USING (station_id)
)"""

STATION_CARD_SQL = f"WITH {CARD_CTE} SELECT * FROM card"

STATION_DETAIL_REPORT_SQL = f"""WITH {CARD_CTE}
SELECT c.*, h.target_ts AS headline_target_ts, h.predicted_value AS headline_value,
       coalesce((SELECT count(*) FROM split b WHERE b.station_id = c.station_id
                 AND b.kind = 'backtest'), 0) AS backtest_rows
FROM card c LEFT JOIN (SELECT * FROM split WHERE headline) h USING (station_id)
"""

REBALANCING_PRIORITY_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY f.severity_score DESC, f.station_id) AS INTEGER) AS rank,
       f.station_id, l.name AS station, f.risk_type, f.severity_score,
       s.num_bikes_available, s.num_docks_available, l.capacity, c.cluster_label,
       f.ts AS flagged_at
FROM latest_flags f
LEFT JOIN located l USING (station_id)
LEFT JOIN latest_status s USING (station_id)
LEFT JOIN latest_clusters c USING (station_id)
WHERE f.risk_type IN ('stockout', 'overflow')
"""

NETWORK_OVERVIEW_SQL = f"""WITH {LATEST_VERSIONS_CTE}
SELECT l.station_id, l.name, l.lat, l.lon, l.capacity, s.num_bikes_available,
       s.num_docks_available, s.ts AS status_ts, f.risk_type, f.severity_score, c.cluster_label
FROM located l
LEFT JOIN latest_status s USING (station_id)
LEFT JOIN latest_flags f USING (station_id)
LEFT JOIN latest_clusters c USING (station_id)
"""

PREDICTED_VS_ACTUAL_SQL = f"""WITH {SPLIT_CTE}, {HOURLY_DEMAND_CTE}
SELECT b.station_id, b.target_ts, b.predicted_value, d.net_flow AS actual_net_flow,
       b.predicted_value - d.net_flow AS error
FROM split b
LEFT JOIN demand d ON d.station_id = b.station_id
                  AND CAST(d.date AS TIMESTAMPTZ) + d.hour * INTERVAL 1 HOUR = b.target_ts
WHERE b.kind = 'backtest'
"""

CLUSTER_USAGE_PROFILE_SQL = f"""WITH {LATEST_VERSIONS_CTE}, {ACTIVE_DAYS_CTE}
SELECT station_id, cluster_label, total_activity / num_days AS avg_trips_per_day,
       weekday_departures / nullif(num_weekdays, 0) AS weekday_avg_departures,
       weekend_departures / nullif(num_weekend_days, 0) AS weekend_avg_departures,
       weekday_avg_departures / (coalesce(weekend_avg_departures, 0) + 0.001) AS weekday_weekend_ratio
FROM latest_clusters JOIN active USING (station_id)
"""


def _outputs(spark, base_dir):
    return (table(spark, base_dir, "forecast_history"), table(spark, base_dir, "risk_flags"),
            table(spark, base_dir, "station_groups"))


def latest_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of the stored forecasts, risk flags and clusters."""
    return ops.latest_model_version(*_outputs(spark, base_dir))


def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored forecasts of the latest forecast version."""
    return ops.latest_predictions(table(spark, base_dir, "forecast_history"))


def latest_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored cluster assignments of the latest clustering version."""
    return ops.latest_clusters(table(spark, base_dir, "station_groups"))


def latest_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's newest flag within the latest flag version."""
    return ops.latest_anomaly_flags(table(spark, base_dir, "risk_flags"))


def latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest snapshot of each station."""
    return ops.latest_status(table(spark, base_dir, "status_history"))


def located_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations with both coordinates."""
    return ops.located_stations(stations(spark, base_dir))


def network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot time, located-station count and map centre."""
    return ops.network_summary(table(spark, base_dir, "status_history"), stations(spark, base_dir))


def station_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-version forecasts per station in target-hour order."""
    return ops.station_predictions(table(spark, base_dir, "forecast_history"))


def anomaly_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored flag per station across all versions, in time order."""
    return ops.anomaly_history(table(spark, base_dir, "risk_flags"))


def split_live_backtest(spark: SparkSession, base_dir: str,
                        as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Latest-version forecasts tagged live or backtest, with headlines."""
    return ops.split_live_backtest(table(spark, base_dir, "forecast_history"), as_of)


def station_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station name: chosen station, latest counts and cluster label."""
    return ops.station_card(stations(spark, base_dir), table(spark, base_dir, "status_history"),
                            table(spark, base_dir, "station_groups"))


def station_detail_report(spark: SparkSession, base_dir: str,
                          as_of=ops.DEFAULT_AS_OF) -> DataFrame:
    """Station card with the headline next-hour forecast and backtest count."""
    return ops.station_detail_report(station_card(spark, base_dir),
                                     split_live_backtest(spark, base_dir, as_of))


def rebalancing_priority(spark: SparkSession, base_dir: str,
                         risk_types=ops.RISK_TYPES) -> DataFrame:
    """Stations at current risk, most severe first."""
    return ops.rebalancing_priority(
        table(spark, base_dir, "risk_flags"), stations(spark, base_dir),
        table(spark, base_dir, "status_history"), table(spark, base_dir, "station_groups"),
        risk_types)


def network_overview(spark: SparkSession, base_dir: str, labels=None) -> DataFrame:
    """Map rows for every located station, optionally filtered by label."""
    return ops.network_overview(
        stations(spark, base_dir), table(spark, base_dir, "status_history"),
        table(spark, base_dir, "risk_flags"), table(spark, base_dir, "station_groups"), labels)


def predicted_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest forecasts beside the observed hourly net flow."""
    return ops.predicted_vs_actual(split_live_backtest(spark, base_dir),
                                   hourly_demand(spark, base_dir))


def cluster_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage summary of each currently clustered station with its label."""
    summary = demand_ops.station_usage_summary(hourly_demand(spark, base_dir))
    return ops.cluster_usage_profile(summary, table(spark, base_dir, "station_groups"))
