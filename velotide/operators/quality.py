"""Data-quality checks: stored-table constraints and the training readiness gate."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.calendar import format_version, parse_utc, ts_literal
from velotide.operators.demand import trip_endpoints

DEFAULT_READY_AS_OF = _dt.datetime(2024, 12, 31, 12, 0)
FRESHNESS_MINUTES = 60


def _keyed_counts(df: DataFrame, keys: list[str], ids: DataFrame | None = None,
                  flags: dict | None = None) -> DataFrame:
    """One row: rows in repeated keys, orphan rows, and flagged rows.

    A single grouped pass counts rows per key (and flagged rows per key); the
    per-key counts then meet the small station-id set for the orphan check.
    """
    flags = flags or {}
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    *[F.count_if(cond).alias(name) for name, cond in flags.items()])
    n = F.col("n")
    aggs = [F.sum(F.when(n > 1, n)).alias("repeated")]
    if ids is not None:
        per_key = per_key.join(ids.select("station_id", F.lit(True).alias("known")),
                               "station_id", "left")
        aggs.append(F.sum(F.when(F.col("station_id").isNotNull() & F.col("known").isNull(), n))
                    .alias("orphans"))
    aggs += [F.sum(name).alias(name) for name in flags]
    return per_key.agg(*aggs)


def check_constraints(stations: DataFrame, snapshots: DataFrame, trips: DataFrame,
                      demand: DataFrame) -> DataFrame:
    """Violation counts of every key, uniqueness, not-null, range and
    foreign-key rule of the stored tables; zero counts are listed too.

    Each large table is read in one grouped pass; foreign keys meet the small
    station dimension (Spark broadcasts it after its size check). Nulls pass
    unique and foreign-key rules.
    """
    ids = stations.select("station_id").distinct()
    codes = stations.where(F.col("short_name").isNotNull()).select(
        F.col("short_name").alias("code")).distinct()
    station_rules = stations.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("name").isNull()).alias("unnamed")).agg(
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("stations_pk"),
        F.sum("unnamed").alias("stations_name_not_null"))
    short_names = (stations.where(F.col("short_name").isNotNull()).groupBy("short_name")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.sum(F.when(F.col("n") > 1, F.col("n")))
                        .alias("stations_short_name_unique")))
    negative = (F.col("num_bikes_available") < 0) | (F.col("num_docks_available") < 0)
    snaps = _keyed_counts(snapshots, ["station_id", "ts"], ids, {"negative": negative}).select(
        F.col("repeated").alias("snapshots_pk"), F.col("orphans").alias("snapshots_station_fk"),
        F.col("negative").alias("snapshot_counts_nonnegative"))
    dem = _keyed_counts(demand, ["station_id", "date", "hour"], ids,
                        {"bad_hour": (F.col("hour") < 0) | (F.col("hour") > 23)}).select(
        F.col("repeated").alias("demand_pk"), F.col("orphans").alias("demand_station_fk"),
        F.col("bad_hour").alias("demand_hour_range"))
    trip_keys = _keyed_counts(trips, ["ride_id"]).select(F.col("repeated").alias("trips_pk"))
    ends = (trip_endpoints(trips).where(F.col("code").isNotNull())
            .groupBy("code", "is_departure").agg(F.count(F.lit(1)).alias("n"))
            .join(codes, "code", "left_anti")
            .agg(F.sum(F.when(F.col("is_departure"), F.col("n"))).alias("trips_start_fk"),
                 F.sum(F.when(~F.col("is_departure"), F.col("n"))).alias("trips_end_fk")))
    wide = (station_rules.crossJoin(short_names).crossJoin(snaps).crossJoin(dem)
            .crossJoin(trip_keys).crossJoin(ends))
    rules = [("stations_pk", "stations"), ("stations_short_name_unique", "stations"),
             ("stations_name_not_null", "stations"), ("snapshots_pk", "snapshots"),
             ("snapshots_station_fk", "snapshots"), ("snapshot_counts_nonnegative", "snapshots"),
             ("trips_pk", "trips"), ("trips_start_fk", "trips"), ("trips_end_fk", "trips"),
             ("demand_pk", "demand"), ("demand_station_fk", "demand"),
             ("demand_hour_range", "demand")]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(tbl).alias("table_name"),
                 F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
        for rule, tbl in rules])))


def upstream_readiness(snapshots: DataFrame, trips: DataFrame,
                       as_of=DEFAULT_READY_AS_OF) -> DataFrame:
    """One row deciding whether daily training may run, and the run's version."""
    as_of = parse_utc(as_of)
    fresh_from = ts_literal(as_of - _dt.timedelta(minutes=FRESHNESS_MINUTES))
    snaps = snapshots.agg(F.max("ts").alias("latest_snapshot"),
                          F.count_if(F.col("ts") >= fresh_from).alias("recent_snapshots"))
    rides = trips.agg(F.count(F.lit(1)).alias("trip_count"))
    return snaps.crossJoin(rides).select(
        ((F.col("recent_snapshots") > 0) & (F.col("trip_count") > 0)).alias("ready"),
        "latest_snapshot", "recent_snapshots", "trip_count",
        F.lit(format_version(as_of)).alias("model_version"))


class NotReady(RuntimeError):
    """Raised when the upstream tables are not fresh enough to train."""
