"""Time-series features for the demand forecaster and the anomaly detector.

Lags count *rows*, not clock hours: hourly demand is sparse (idle hours have
no row) and the lag of n is the n-th earlier active hour. Windows partition by
station; a station's series is bounded by the number of clock hours (or
snapshots) in the time range, not by the data volume, and Spark's window
operator spills it if needed. The same-slot prior means partition by
(station, hour, weekday), which splits each series further.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velotide.functions.calendar import day_of_week, hour_ts, is_weekend, parse_utc, ts_literal

FORECAST_FEATURES = ["hour", "day_of_week", "is_weekend", "capacity", "hist_avg_hour_dow",
                     "lag_1h", "lag_24h", "lag_168h"]
TARGET = "net_flow"
BASELINE = "lag_168h"
ANOMALY_FEATURES = ["hour", "day_of_week", "occupancy_ratio", "rate_of_change",
                    "deviation_from_hist_avg"]
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)


def demand_with_capacity(demand: DataFrame, stations: DataFrame, as_of=DEFAULT_AS_OF,
                         lookback_days: int | None = None) -> DataFrame:
    """Hourly demand inner-joined to station capacity; with a lookback, only
    dates on or after ``as_of``'s date minus ``lookback_days``."""
    if lookback_days is not None:
        start = parse_utc(as_of).date() - _dt.timedelta(days=lookback_days)
        demand = demand.where(F.col("date") >= F.lit(start))
    return demand.join(stations.select("station_id", "capacity"), "station_id").select(
        "station_id", "date", "hour", "departures", "arrivals", "net_flow", "capacity")


def prior_mean(value: str, keys: list[str], order: str):
    """(mean, count) of strictly earlier rows of the same group."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.avg(value).over(w), F.count(value).over(w)


def demand_lags(demand: DataFrame) -> DataFrame:
    """Net flow 1, 24 and 168 rows earlier in each station's hourly series."""
    rows = demand.withColumn("ts", hour_ts("date", "hour"))
    w = Window.partitionBy("station_id").orderBy("ts")
    return rows.select("station_id", "ts", "net_flow",
                       *[F.lag("net_flow", n).over(w).alias(f"lag_{n}h") for n in (1, 24, 168)])


def expanding_prior_mean(demand: DataFrame) -> DataFrame:
    """Mean net flow of strictly earlier rows with the same station, hour and weekday."""
    rows = demand.select("station_id", "date", "hour", "net_flow",
                         hour_ts("date", "hour").alias("ts"),
                         day_of_week("date").alias("day_of_week"))
    mean, count = prior_mean("net_flow", ["station_id", "hour", "day_of_week"], "date")
    return rows.select("station_id", "ts", mean.alias("prior_mean"), count.alias("prior_rows"))


def demand_features(rows: DataFrame) -> DataFrame:
    """Calendar fields, row lags and the prior same-slot mean for each station hour."""
    base = rows.select("*", hour_ts("date", "hour").alias("ts"),
                       day_of_week("date").alias("day_of_week"),
                       is_weekend("date").alias("is_weekend"))
    by_station = Window.partitionBy("station_id").orderBy("ts")
    mean, _ = prior_mean("net_flow", ["station_id", "hour", "day_of_week"], "ts")
    return base.select(
        "station_id", "ts", "date", "hour", "day_of_week", "is_weekend", "capacity",
        "departures", "arrivals", "net_flow",
        *[F.lag("net_flow", n).over(by_station).alias(f"lag_{n}h") for n in (1, 24, 168)],
        mean.alias("hist_avg_hour_dow"))


class TooFewRows(ValueError):
    """Raised when a model input has fewer rows than required."""


def complete_cases(features: DataFrame, columns=None, min_rows: int = 1) -> DataFrame:
    """Rows carrying every model feature, the target and the baseline.

    Fails when fewer than ``min_rows`` rows survive; the check reads at most
    ``min_rows`` rows.
    """
    columns = list(columns or FORECAST_FEATURES + [TARGET])
    kept = features.na.drop(subset=columns)
    if min_rows > 0 and kept.limit(min_rows).count() < min_rows:
        raise TooFewRows(f"fewer than {min_rows} complete rows")
    return kept


def chronological_cutoff(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """One row holding the global cutoff ``ts``: the ``ts`` at zero-based
    position floor(n * (1 - test_fraction)) of all rows sorted by ``ts``.

    Exact, not approximate: rows are counted per distinct ``ts`` (one value per
    clock hour, so a small table), a running sum over that table finds the
    first ``ts`` whose cumulative count exceeds the position.
    """
    per_ts = rows.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    ranked = per_ts.select("ts", F.sum("n").over(ordered).alias("upto"),
                           F.sum("n").over(everything).alias("total"))
    position = F.floor(F.col("total") * F.lit(1.0 - test_fraction))
    return ranked.where(F.col("upto") > position).agg(F.min("ts").alias("cutoff"))


def chronological_split(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Tag every row train (``ts`` before the cutoff) or test; ties go to test."""
    cutoff = chronological_cutoff(rows, test_fraction)
    return rows.crossJoin(F.broadcast(cutoff)).withColumn(
        "split", F.when(F.col("ts") < F.col("cutoff"), "train").otherwise("test"))


def recent_snapshots(snapshots: DataFrame, stations: DataFrame, as_of=DEFAULT_AS_OF,
                     lookback_days: int = 30) -> DataFrame:
    """Snapshots with ``ts >= as_of - lookback_days`` (no upper bound), joined
    to station capacity. The time filter reaches the Parquet scan."""
    start = parse_utc(as_of) - _dt.timedelta(days=lookback_days)
    return (snapshots.where(F.col("ts") >= ts_literal(start))
            .join(stations.select("station_id", "capacity"), "station_id")
            .select("station_id", "ts", "num_bikes_available", "num_docks_available",
                    "capacity"))


def anomaly_features(rows: DataFrame) -> DataFrame:
    """Hour, weekday, occupancy, change from the previous snapshot and deviation
    from the prior same-slot mean of bikes available."""
    bikes = F.col("num_bikes_available")
    base = rows.select("station_id", "ts", "num_bikes_available", "capacity",
                       F.hour("ts").alias("hour"), day_of_week("ts").alias("day_of_week"))
    by_station = Window.partitionBy("station_id").orderBy("ts")
    mean, _ = prior_mean("num_bikes_available", ["station_id", "hour", "day_of_week"], "ts")
    out = base.select(
        "*",
        F.try_divide(bikes.cast("double"),
                     F.when(F.col("capacity") != 0, F.col("capacity"))).alias("occupancy_ratio"),
        (bikes - F.lag(bikes, 1).over(by_station)).alias("rate_of_change"),
        mean.alias("hist_avg_hour_dow"))
    return out.withColumn("deviation_from_hist_avg", bikes - F.col("hist_avg_hour_dow"))


def forecast_metrics(predictions: DataFrame, complete: DataFrame) -> DataFrame:
    """Per forecast version: MAE and RMSE of the model and of the
    same-hour-last-week baseline, over predictions of complete feature rows."""
    scored = predictions.join(
        complete.select("station_id", F.col("ts").alias("target_ts"), TARGET, BASELINE),
        ["station_id", "target_ts"])
    err = F.col("predicted_value") - F.col(TARGET)
    base_err = (F.col(BASELINE) - F.col(TARGET)).cast("double")
    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(base_err)).alias("baseline_mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"))
