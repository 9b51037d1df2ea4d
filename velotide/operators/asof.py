"""Nearest-in-time lookups of station snapshots, and features built on them.

Spark has no as-of join. ``nearest_snapshot`` turns the band condition
``|ts - probe| <= tolerance`` into an equi-join on a time bucket of width
``tolerance``: a snapshot in bucket b can only match probes whose band covers
b, so each probe is expanded to the (at most three) buckets its band touches.
The join then compares only snapshots of neighbouring buckets, never all
pairs, and a ``min_by`` aggregate keeps the closest snapshot per probe and
station (partial aggregation happens before the shuffle).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.calendar import day_of_week, hour_ts, is_weekend, parse_utc, ts_literal

DEFAULT_TOLERANCE_MINUTES = 20
DEFAULT_AS_OF = _dt.datetime(2024, 12, 30, 17, 45)


def hourly_probes(spark, start, end) -> DataFrame:
    """Every top of the hour from ``start`` to ``end`` inclusive, as ``probe_ts``."""
    lo, hi = ts_literal(parse_utc(start)), ts_literal(parse_utc(end))
    return spark.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("probe_ts"))


def nearest_snapshot(snapshots: DataFrame, probes: DataFrame,
                     tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
                     probe_range=None) -> DataFrame:
    """Per (probe_ts, station_id): the snapshot closest to the probe within the
    tolerance on either side, bounds inclusive; the earlier wins on ties.

    ``probe_range`` = (first, last) probe time, when known, becomes a literal
    time filter on the snapshots so the scan skips row groups outside it.
    """
    width = int(tolerance_minutes) * 60_000_000
    if probe_range is not None:
        pad = _dt.timedelta(minutes=int(tolerance_minutes))
        lo, hi = parse_utc(probe_range[0]) - pad, parse_utc(probe_range[1]) + pad
        snapshots = snapshots.where((F.col("ts") >= ts_literal(lo)) & (F.col("ts") <= ts_literal(hi)))
    p_us = F.unix_micros("probe_ts")
    buckets = probes.select("probe_ts").distinct().select(
        "probe_ts",
        F.explode(F.sequence(F.floor((p_us - width) / width),
                             F.floor((p_us + width) / width))).alias("bucket"))
    snaps = snapshots.select("station_id", "ts", "num_bikes_available",
                             F.floor(F.unix_micros("ts") / width).alias("bucket"))
    gap = F.abs(F.unix_micros("ts") - F.unix_micros("probe_ts"))
    candidates = snaps.join(buckets, "bucket").where(gap <= width)
    picked = candidates.groupBy("probe_ts", "station_id").agg(
        F.min_by(F.struct("ts", "num_bikes_available"),
                 F.struct(gap.alias("gap"), F.col("ts"))).alias("s"))
    return picked.select("probe_ts", "station_id", F.col("s.ts").alias("ts"),
                         F.col("s.num_bikes_available").alias("num_bikes_available"))


def flow_proxy(snapshots: DataFrame, windows: DataFrame,
               tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
               probe_range=None) -> DataFrame:
    """Bikes at each window's start minus bikes at its end, per station.

    ``windows`` holds (window_start, window_end). Both edges are looked up in
    one nearest-snapshot pass over the distinct edge times. A station gets a
    row when it has a snapshot near either edge; ``flow`` is null unless both.
    """
    edges = (windows.select(F.col("window_start").alias("probe_ts"))
             .unionByName(windows.select(F.col("window_end").alias("probe_ts"))))
    near = nearest_snapshot(snapshots, edges, tolerance_minutes, probe_range).select(
        "probe_ts", "station_id", "num_bikes_available")
    start = windows.join(near.withColumnRenamed("probe_ts", "window_start")
                         .withColumnRenamed("num_bikes_available", "start_bikes"),
                         "window_start")
    end = windows.join(near.withColumnRenamed("probe_ts", "window_end")
                       .withColumnRenamed("num_bikes_available", "end_bikes"),
                       "window_end")
    joined = start.join(end, ["window_start", "window_end", "station_id"], "full_outer")
    return joined.select("window_start", "station_id", "start_bikes", "end_bikes",
                         (F.col("start_bikes") - F.col("end_bikes")).alias("flow"))


def clock_hour_windows(spark, day) -> DataFrame:
    """The 24 windows [h, h + 1 hour) of one UTC day."""
    start = parse_utc(day).replace(hour=0, minute=0, second=0, microsecond=0)
    return hourly_probes(spark, start, start + _dt.timedelta(hours=23)).select(
        F.col("probe_ts").alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), F.col("probe_ts")).alias("window_end"))


def next_hour(as_of) -> _dt.datetime:
    """The top of the hour after ``as_of`` (the hour a live forecast targets)."""
    t = parse_utc(as_of) + _dt.timedelta(hours=1)
    return t.replace(minute=0, second=0, microsecond=0)


def live_features(spark, stations: DataFrame, snapshots: DataFrame, demand: DataFrame | None,
                  as_of=DEFAULT_AS_OF,
                  tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES,
                  seasonal: DataFrame | None = None) -> DataFrame:
    """Next-hour forecasting features per station with a capacity.

    The target hour T is the top of the hour after ``as_of``. Lags are flow
    proxies over (T-1h, as_of), (T-24h, T-23h) and (T-168h, T-167h), using
    snapshots up to ``as_of`` only; the seasonal mean uses demand hours before
    T. Missing seasonal means become 0.0 and missing lags take the seasonal
    mean, so no feature is null. Who keeps seasonal means can give them as
    ``seasonal`` (``station_id`` and ``hist``) instead of ``demand``.
    """
    as_of = parse_utc(as_of)
    target = next_hour(as_of)
    hours = _dt.timedelta(hours=1)
    windows = {
        "lag_1h": (target - hours, as_of),
        "lag_24h": (target - 24 * hours, target - 23 * hours),
        "lag_168h": (target - 168 * hours, target - 167 * hours),
    }
    win_df = spark.createDataFrame(
        [(name, s, e) for name, (s, e) in windows.items()],
        "lag string, window_start timestamp, window_end timestamp")
    past = snapshots.where(F.col("ts") <= ts_literal(as_of))
    edges = [t for pair in windows.values() for t in pair]
    flows = flow_proxy(past, win_df.select("window_start", "window_end"), tolerance_minutes,
                       (min(edges), max(edges)))
    lags = (flows.join(F.broadcast(win_df), "window_start")
            .groupBy("station_id")
            .pivot("lag", list(windows))
            .agg(F.first("flow")))
    if seasonal is None:
        seasonal = (demand.where(hour_ts("date", "hour") < ts_literal(target))
                    .where((F.col("hour") == target.hour)
                           & (day_of_week("date") == target.weekday()))
                    .groupBy("station_id").agg(F.avg("net_flow").alias("hist")))
    t = ts_literal(target)
    base = stations.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    out = base.join(seasonal, "station_id", "left").join(lags, "station_id", "left")
    hist = F.coalesce(F.col("hist"), F.lit(0.0))
    return out.select(
        "station_id", t.alias("target_ts"), "capacity",
        F.lit(target.hour).alias("hour"), day_of_week(t).alias("day_of_week"),
        is_weekend(t).alias("is_weekend"), hist.alias("hist_avg_hour_dow"),
        *[F.coalesce(F.col(n).cast("double"), hist).alias(n) for n in windows])
