"""Station identity: merging information polls, placeholder stations for trip
codes, and code conflicts.

Stations are keyed by ``station_id`` while trips carry the station *code*
(``short_name``). Trip codes unknown to the stored stations get a placeholder
``legacy:<code>`` so their trips still resolve; conflicts (a code held by
several stations, or a trip code nobody holds) are reported before demand is
written, since a duplicate code would count its trips twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotide.functions.calendar import parse_utc, ts_literal
from velotide.operators.demand import trip_endpoints
from velotide.operators.merge import last_per_key, upsert
from velotide.sources.feeds import parse_station_information, validate_info_polls

STATION_COLUMNS = ["station_id", "short_name", "name", "lat", "lon", "capacity", "first_seen",
                   "last_seen"]
LEGACY_PREFIX = "legacy:"


def newest_accepted_info_poll(info_polls: DataFrame) -> DataFrame:
    """One row (poll_id, fetched_at) of the newest accepted information poll."""
    accepted = validate_info_polls(info_polls).where("accepted")
    return accepted.agg(F.max_by(F.struct("poll_id", "fetched_at"),
                                 F.struct("fetched_at", "poll_id")).alias("p")).select(
        "p.poll_id", "p.fetched_at").where(F.col("poll_id").isNotNull())


def station_batch(info_polls: DataFrame) -> DataFrame:
    """Stations of the newest accepted poll; the last listed element per id wins."""
    newest = newest_accepted_info_poll(info_polls).select("poll_id")
    rows = parse_station_information(info_polls).join(F.broadcast(newest), "poll_id", "left_semi")
    return last_per_key(rows.select("station_id", "pos", "short_name", "name", "lat", "lon",
                                    "capacity", "fetched_at"), ["station_id"], ["pos"])


def upsert_stations(stored: DataFrame, info_polls: DataFrame) -> DataFrame:
    """The stations table after merging the newest accepted information poll.

    Batch stations take the poll's attributes (an incoming null overwrites)
    and ``last_seen`` = the poll's fetch time; they keep their stored
    ``first_seen``, or get the fetch time when new. Other stations are kept.
    """
    batch = station_batch(info_polls)
    known = stored.select("station_id", F.col("first_seen").alias("stored_first_seen"))
    merged = batch.join(known, "station_id", "left").select(
        "station_id", "short_name", "name", "lat", "lon", "capacity",
        F.coalesce("stored_first_seen", "fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"))
    return upsert(stored.select(*STATION_COLUMNS), merged, ["station_id"])


def register_legacy_stations(stored: DataFrame, codes: DataFrame,
                             as_of=_dt.datetime(2025, 1, 15)) -> DataFrame:
    """Placeholder rows for named trip codes that equal no stored short_name.

    ``codes`` holds (code, name) as chosen by ``trip_station_codes``. Existing
    stations, placeholders included, are never changed.
    """
    held = stored.where(F.col("short_name").isNotNull()).select(F.col("short_name").alias("code"))
    at = ts_literal(parse_utc(as_of))
    return codes.join(held, "code", "left_anti").select(
        F.concat(F.lit(LEGACY_PREFIX), F.col("code")).alias("station_id"),
        F.col("code").alias("short_name"), "name",
        F.lit(None).cast(T.DoubleType()).alias("lat"), F.lit(None).cast(T.DoubleType()).alias("lon"),
        F.lit(None).cast(T.IntegerType()).alias("capacity"),
        at.alias("first_seen"), at.alias("last_seen"))


def code_endpoint_counts(trips: DataFrame) -> DataFrame:
    """(code, endpoints): trip start plus end fields equal to each code."""
    return (trip_endpoints(trips).where(F.col("code").isNotNull())
            .groupBy("code").agg(F.count(F.lit(1)).alias("endpoints")))


def station_code_conflicts(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Codes that break station identity.

    ``duplicate_code``: a short_name held by two or more stations, with their
    ids in ascending order. ``unregistered_code``: a trip code no station
    holds. ``endpoints`` counts the trip endpoints carrying the code.
    """
    counts = code_endpoint_counts(trips)
    held = stations.where(F.col("short_name").isNotNull()).groupBy(
        F.col("short_name").alias("code")).agg(
        F.count(F.lit(1)).alias("holders"),
        F.sort_array(F.collect_list("station_id")).alias("stations"))
    duplicates = (held.where(F.col("holders") >= 2).join(counts, "code", "left")
                  .select(F.lit("duplicate_code").alias("kind"), "code", "stations",
                          F.coalesce("endpoints", F.lit(0).cast("long")).alias("endpoints")))
    unregistered = counts.join(held, "code", "left_anti").select(
        F.lit("unregistered_code").alias("kind"), "code",
        F.array().cast(T.ArrayType(T.StringType())).alias("stations"), "endpoints")
    return duplicates.unionByName(unregistered)


def placeholder_takeovers(stations: DataFrame) -> DataFrame:
    """(station_id, taken_by) of each placeholder whose code exactly one other station
    has: the live station has since appeared, and both count the same rides."""
    is_placeholder = F.col("station_id") == F.concat(F.lit(LEGACY_PREFIX), F.col("short_name"))
    codes = stations.where(F.col("short_name").isNotNull()).groupBy("short_name").agg(
        F.count("*").alias("holders"), F.max(F.when(is_placeholder, F.col("station_id"))).alias("station_id"),
        F.max(F.when(~is_placeholder, F.col("station_id"))).alias("taken_by"))
    return codes.where("holders = 2 and station_id is not null").select("station_id", "taken_by")


def shared_codes(stations: DataFrame) -> DataFrame:
    """Codes that several live stations hold, so that no placeholder can be handed over:
    ``short_name`` and their ids."""
    live = stations.where(F.col("short_name").isNotNull() & (F.col("station_id") != F.concat(F.lit(LEGACY_PREFIX), F.col("short_name"))))
    return live.groupBy("short_name").agg(F.array_sort(F.collect_set("station_id")).alias("stations")).where(F.size("stations") > 1)


def hand_over(rows: DataFrame, takeovers: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with those of taken-over placeholders given to the stations that took over.
    Where such a station has a row with the same ``keys``, its own stays."""
    moved = rows.join(takeovers, "station_id").withColumn("station_id", F.col("taken_by")).select(*rows.columns)
    return (rows.join(takeovers, "station_id", "left_anti").select(*rows.columns)
            .unionByName(moved.join(rows.select("station_id", *keys), ["station_id", *keys], "left_anti").select(*rows.columns)))
