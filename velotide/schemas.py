"""Declared schemas of the stored and landed tables. Nothing is inferred."""

from pyspark.sql import types as T

S, TS, I, D, B, L, DT = (T.StringType(), T.TimestampType(), T.IntegerType(),
                         T.DoubleType(), T.BooleanType(), T.LongType(), T.DateType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed and stored inputs.
TRIP_ROWS = _struct(
    ("archive", S), ("member", S), ("line_no", I), ("ride_id", S), ("rideable_type", S),
    ("started_at", TS), ("ended_at", TS), ("start_station_name", S), ("start_station_id", S),
    ("end_station_name", S), ("end_station_id", S), ("start_lat", D), ("start_lng", D),
    ("end_lat", D), ("end_lng", D), ("member_casual", S))
ARCHIVE_MEMBERS = _struct(("archive", S), ("member", S), ("header_line", S), ("size_bytes", L))
ARCHIVE_KEYS = _struct(("key", S), ("size_bytes", L), ("last_modified", TS))
LANDED_FILES = _struct(("path", S), ("modification_time", TS), ("length", L), ("content", T.BinaryType()))
LOADED_MONTHS = _struct(("yyyymm", S), ("row_count", I), ("loaded_at", TS))
STATIONS = _struct(
    ("station_id", S), ("short_name", S), ("name", S), ("lat", D), ("lon", D),
    ("capacity", I), ("first_seen", TS), ("last_seen", TS))
POLLS = _struct(("poll_id", S), ("fetched_at", TS), ("payload", S))
SNAPSHOTS = _struct(
    ("station_id", S), ("ts", TS), ("num_bikes_available", I), ("num_docks_available", I),
    ("is_renting", B), ("is_returning", B))
PREDICTIONS = _struct(
    ("station_id", S), ("target_ts", TS), ("predicted_value", D), ("model_version", S),
    ("generated_at", TS))
FLAGS = _struct(
    ("station_id", S), ("ts", TS), ("risk_type", S), ("severity_score", D), ("model_version", S))
CLUSTERS = _struct(
    ("station_id", S), ("cluster_id", I), ("cluster_label", S), ("model_version", S),
    ("computed_at", TS))
MODEL_RUNS = _struct(
    ("model_name", S), ("run_ts", TS), ("metric_name", S), ("metric_value", D),
    ("baseline_metric_value", D))

# Derived tables.
TRIPS = _struct(
    ("ride_id", S), ("rideable_type", S), ("started_at", TS), ("ended_at", TS),
    ("start_station_id", S), ("end_station_id", S), ("member_casual", S))
HOURLY_DEMAND = _struct(
    ("station_id", S), ("date", DT), ("hour", I), ("departures", I), ("arrivals", I),
    ("net_flow", I))
SEASONAL_DEMAND = _struct(
    ("station_id", S), ("month", S), ("day_of_week", I), ("hour", I), ("net_flow_sum", L), ("hours", L))

# Stored table name -> schema, as landed under a base folder as <name>.parquet.
TABLES = {
    "trip_rows": TRIP_ROWS,
    "archive_members": ARCHIVE_MEMBERS,
    "archive_keys": ARCHIVE_KEYS,
    "loaded_months": LOADED_MONTHS,
    "station_registry": STATIONS,
    "info_polls": POLLS,
    "feed_docs": POLLS,
    "status_polls": POLLS,
    "status_history": SNAPSHOTS,
    "forecast_history": PREDICTIONS,
    "risk_flags": FLAGS,
    "station_groups": CLUSTERS,
    "landed_archives": LANDED_FILES,
    "stored_demand": HOURLY_DEMAND,
    "collector_polls": POLLS,
}
