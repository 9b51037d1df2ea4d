"""Hourly station demand and the usage aggregates derived from it.

Trip endpoints carry station *codes* (``short_name``); stored stations are keyed
by ``station_id``. Every aggregate here groups by code first and resolves codes
to stations afterwards, so the join sees one row per code-hour rather than one
per trip, and a hub code holding a large share of all trips is reduced by
partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.calendar import day_of_week, hour_ts, parse_utc, ts_literal

DEFAULT_START = _dt.datetime(2023, 1, 1)
DEFAULT_END = _dt.datetime(2025, 1, 1)


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """Two rows per trip: (is_departure, code, ts) for its start and its end."""
    return trips.select(F.inline(F.array(
        F.struct(F.lit(True).alias("is_departure"), F.col("start_station_id").alias("code"),
                 F.col("started_at").alias("ts")),
        F.struct(F.lit(False).alias("is_departure"), F.col("end_station_id").alias("code"),
                 F.col("ended_at").alias("ts")))))


def resolve_codes(df: DataFrame, stations: DataFrame, code_col: str = "code") -> DataFrame:
    """Replace a code column by ``station_id`` of every station whose
    ``short_name`` equals it exactly; unresolved codes drop.

    The station dimension is small; Spark's size-checked planner (and AQE at
    run time) broadcasts it, and falls back to a shuffle join if it is not.
    """
    dim = stations.select(F.col("short_name").alias(code_col), "station_id").where(
        F.col(code_col).isNotNull())
    return df.join(dim, code_col, "inner").drop(code_col)


def hourly_station_demand(trips: DataFrame, stations: DataFrame,
                          start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Departures and arrivals per station and UTC clock hour, with net flow.

    Each endpoint counts when its own time lies in ``[start, end)`` and its code
    is non-null; the other endpoint of the trip is judged separately. One pass
    over the endpoints with two conditional counts equals the full outer join of
    the departure and arrival aggregates, with a single shuffle. Idle hours get
    no row.
    """
    lo, hi = ts_literal(parse_utc(start)), ts_literal(parse_utc(end))

    def in_range(c):
        return (F.col(c) >= lo) & (F.col(c) < hi)

    ends = (trips.where(in_range("started_at") | in_range("ended_at"))
            .transform(trip_endpoints)
            .where(F.col("code").isNotNull() & (F.col("ts") >= lo) & (F.col("ts") < hi)))
    per_code = (ends.groupBy("code", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"))
                .agg(F.count_if("is_departure").cast("int").alias("departures"),
                     F.count_if(~F.col("is_departure")).cast("int").alias("arrivals")))
    return (resolve_codes(per_code, stations)
            .select("station_id", "date", "hour", "departures", "arrivals",
                    (F.col("departures") - F.col("arrivals")).alias("net_flow")))


def seasonal_average(demand: DataFrame) -> DataFrame:
    """Mean net flow per (station, hour, weekday) over all history; idle hours
    are absent rather than zero."""
    return (demand.groupBy("station_id", "hour", day_of_week("date").alias("day_of_week"))
            .agg(F.avg("net_flow").alias("avg_net_flow"), F.count(F.lit(1)).alias("row_count")))


def _daily(demand: DataFrame) -> DataFrame:
    """Per station and active date: departures, activity, a weekend flag, and
    the count, sum and sum of squares of hourly net flow."""
    net = F.col("net_flow").cast("long")
    return (demand.groupBy("station_id", "date")
            .agg(F.sum("departures").alias("departures"),
                 F.sum(F.col("departures") + F.col("arrivals")).alias("activity"),
                 F.count(F.lit(1)).alias("hours"), F.sum(net).alias("net_sum"),
                 F.sum(net * net).alias("net_sq"))
            .withColumn("weekend", day_of_week("date") >= 5))


def usage_totals(demand: DataFrame) -> DataFrame:
    """Active days, weekday and weekend departures, activity and the sample
    variance of hourly net flow, per station.

    Two-level aggregation (daily, then per station) counts active days without
    a distinct count. The sample variance is carried through the daily level as
    integer count, sum and sum of squares, so one pass suffices and the
    numerator ``n * sum(x^2) - sum(x)^2`` is exact.
    """
    weekend = F.col("weekend")
    totals = (_daily(demand).groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("num_days"),
                   F.count_if(~weekend).alias("num_weekdays"),
                   F.count_if(weekend).alias("num_weekend_days"),
                   F.sum(F.when(~weekend, F.col("departures"))).alias("weekday_departures"),
                   F.sum(F.when(weekend, F.col("departures"))).alias("weekend_departures"),
                   F.sum("activity").alias("total_activity"),
                   F.sum("hours").alias("n"), F.sum("net_sum").alias("s"),
                   F.sum("net_sq").alias("q")))
    n = F.col("n")
    variance = F.when(n > 1, (n * F.col("q") - F.col("s") * F.col("s")).cast("double")
                      / (n * (n - 1)).cast("double"))
    return totals.select(
        "station_id", "num_days", "num_weekdays", "num_weekend_days",
        F.col("weekday_departures").cast("long").alias("weekday_departures"),
        F.col("weekend_departures").cast("long").alias("weekend_departures"),
        F.col("total_activity").cast("long").alias("total_activity"),
        variance.alias("net_flow_variance"))


def peak_hour(demand: DataFrame) -> DataFrame:
    """The hour of day with the most departures per station; ties go to the
    lowest hour."""
    per_hour = demand.groupBy("station_id", "hour").agg(
        F.sum("departures").cast("long").alias("total_departures"))
    best = per_hour.groupBy("station_id").agg(F.max_by(
        F.struct("hour", "total_departures"),
        F.struct("total_departures", (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select("station_id", F.col("b.hour").alias("peak_hour"),
                       F.col("b.total_departures").alias("total_departures"))


def avg_trip_duration(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean minutes per start station over trips that end after they start."""
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    per_code = (trips.where((F.col("ended_at") > F.col("started_at"))
                            & F.col("start_station_id").isNotNull())
                .groupBy(F.col("start_station_id").alias("code"))
                .agg((F.avg(micros) / 6e7).alias("avg_trip_duration_min"),
                     F.count(F.lit(1)).alias("trip_count")))
    return (resolve_codes(per_code, stations)
            .select("station_id", "avg_trip_duration_min", "trip_count"))


def station_usage_features(totals: DataFrame, peaks: DataFrame, durations: DataFrame) -> DataFrame:
    """The five clustering features per station (placeholders included)."""
    weekday_avg = F.try_divide(F.col("weekday_departures"), F.col("num_weekdays"))
    weekend_avg = F.try_divide(F.col("weekend_departures"), F.col("num_weekend_days"))
    return (totals.join(peaks.select("station_id", "peak_hour"), "station_id", "left")
            .join(durations.select("station_id", "avg_trip_duration_min"), "station_id", "left")
            .select("station_id",
                    (F.col("total_activity") / F.col("num_days")).alias("avg_trips_per_day"),
                    (weekday_avg / (F.coalesce(weekend_avg, F.lit(0.0)) + F.lit(0.001)))
                    .alias("weekday_weekend_ratio"),
                    F.col("peak_hour").cast("int").alias("peak_hour"),
                    "avg_trip_duration_min", "net_flow_variance"))


def station_usage_summary(demand: DataFrame) -> DataFrame:
    """Mean daily activity and mean weekday / weekend daily departures per
    station, over active dates only."""
    weekend = F.col("weekend")
    return (_daily(demand).groupBy("station_id")
            .agg(F.avg("activity").alias("avg_trips_per_day"),
                 F.avg(F.when(~weekend, F.col("departures"))).alias("weekday_avg_departures"),
                 F.avg(F.when(weekend, F.col("departures"))).alias("weekend_avg_departures")))


def station_actuals(demand: DataFrame) -> DataFrame:
    """Observed hourly net flow per station as a UTC series with its position."""
    from pyspark.sql.window import Window
    ts = hour_ts("date", "hour")
    return (demand.select("station_id", ts.alias("ts"), "net_flow")
            .withColumn("seq", F.row_number().over(
                Window.partitionBy("station_id").orderBy("ts")))
            .select("station_id", "seq", "ts", "net_flow"))
