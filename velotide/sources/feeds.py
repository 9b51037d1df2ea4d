"""Landed station-feed documents: discovery, station information, station status.

Each landed document is a row ``(poll_id, fetched_at, payload)`` with the raw
JSON text. Parsing uses ``from_json`` with declared schemas, or variants where the
JSON type of a value matters (unknown fields are ignored), and array functions evaluated per document, so a poll is judged
without any shuffle; only the flattening to one row per station explodes.

Identifier and flag fields are declared as strings: Spark's JSON reader keeps
the text of a non-string token for a string field, so ``123`` becomes
``'123'`` and ``true`` becomes ``'true'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS_SCHEMA = T.StructType([T.StructField("data", T.MapType(T.StringType(), T.StructType([
    T.StructField("feeds", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])))])))])

INFO_ELEMENT = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("short_name", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("capacity", T.IntegerType())])
INFO_SCHEMA = T.StructType([T.StructField("data", T.StructType([
    T.StructField("stations", T.ArrayType(INFO_ELEMENT))]))])

# Largest plausible bikes + docks total at one station.
MAX_STATION_TOTAL = 500


def resolve_feeds(feed_docs: DataFrame, lang: str = "en") -> DataFrame:
    """Per discovery document: (poll_id, feed_name, url) of the requested
    language's block, else of the document's first language; a repeated feed
    name keeps its last URL."""
    langs = F.json_object_keys(F.get_json_object("payload", "$.data"))
    chosen = F.when(F.array_contains(langs, F.lit(lang)), F.lit(lang)).otherwise(
        F.try_element_at(langs, F.lit(1)))
    block = F.try_element_at(F.from_json("payload", FEEDS_SCHEMA)["data"], chosen)
    feeds = feed_docs.select("poll_id", F.posexplode(block["feeds"]).alias("pos", "feed"))
    return (feeds.groupBy("poll_id", F.col("feed.name").alias("feed_name"))
            .agg(F.max_by("feed.url", "pos").alias("url")))


def _info_stations(info_polls: DataFrame) -> DataFrame:
    return info_polls.select(
        "poll_id", "fetched_at",
        F.coalesce(F.from_json("payload", INFO_SCHEMA)["data"]["stations"],
                   F.array().cast(T.ArrayType(INFO_ELEMENT))).alias("stations"))


def _lacks_required(stations: Column) -> Column:
    return F.exists(stations, lambda s: s["station_id"].isNull() | s["name"].isNull())


def validate_info_polls(info_polls: DataFrame) -> DataFrame:
    """Verdict per information poll: ``empty`` with no element,
    ``missing_field`` when an element lacks its id or name, else accepted."""
    polls = _info_stations(info_polls)
    stations = F.col("stations")
    reason = (F.when(F.size(stations) == 0, F.lit("empty"))
              .when(_lacks_required(stations), F.lit("missing_field")))
    return polls.select("poll_id", "fetched_at", F.size(stations).alias("stations"),
                        reason.isNull().alias("accepted"), reason.alias("reason"))


def parse_station_information(info_polls: DataFrame) -> DataFrame:
    """One typed row per listed station; a poll with an element lacking its
    id or name yields no rows."""
    polls = _info_stations(info_polls).where(~_lacks_required(F.col("stations")))
    rows = polls.select("poll_id", "fetched_at",
                        F.posexplode("stations").alias("pos", "s"))
    return rows.select("poll_id", "fetched_at", "pos",
                       *[F.col(f"s.{c}").alias(c) for c in
                         ("station_id", "short_name", "name", "lat", "lon", "capacity")])


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll id (a poll that landed twice is a copy)."""
    return polls.dropDuplicates(["poll_id"])


def _count(element: Column, name: str) -> Column:
    """A listed count as a whole number: 0 if missing, null if it is unreadable.

    A JSON number loses its fraction, and text must hold a whole number. Numbers no
    station can have are cut to a billion, which the rules then reject.
    """
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(element, path, "variant"))
    number = F.greatest(F.lit(-1e9), F.least(F.lit(1e9), F.try_variant_get(element, path, "double"))).cast("int")
    text = F.try_variant_get(element, path, "string")
    return (F.when(kind.isNull(), F.lit(0))
            .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | ((kind == "STRING") & text.rlike("^-?[0-9]+$")), number))


def _flag(element: Column, name: str) -> Column:
    return F.coalesce(F.lower(F.try_variant_get(element, f"$.{name}", "string")).isin("1", "true"), F.lit(False))


def _status_element(element: Column) -> Column:
    return F.struct(
        F.try_variant_get(element, "$.station_id", "string").alias("station_id"),
        _count(element, "num_bikes_available").alias("bikes"), _count(element, "num_docks_available").alias("docks"),
        _flag(element, "is_renting").alias("is_renting"), _flag(element, "is_returning").alias("is_returning"),
        F.try_variant_get(element, "$.last_reported", "double").alias("last_reported"))


def _status_stations(status_polls: DataFrame) -> DataFrame:
    """Each distinct poll with its typed ``stations``; none if the payload isn't valid
    JSON with a station list. Values are read as variants, which keep their JSON type."""
    listed = F.try_variant_get(F.try_parse_json("payload"), "$.data.stations", "array<variant>")
    return distinct_polls(status_polls).select(
        "poll_id", "fetched_at",
        F.transform(F.coalesce(listed, F.array().cast("array<variant>")), _status_element).alias("stations"))


def _explode_status(polls: DataFrame) -> DataFrame:
    rows = polls.select("poll_id", "fetched_at", F.posexplode("stations").alias("pos", "s"))
    last = F.col("s.last_reported")
    return rows.select(
        "poll_id", "fetched_at", "pos", F.col("s.station_id").alias("station_id"),
        F.coalesce(F.timestamp_seconds(F.when(last != 0, last)), F.col("fetched_at")).alias("ts"),
        F.col("s.bikes").alias("num_bikes_available"), F.col("s.docks").alias("num_docks_available"),
        F.col("s.is_renting").alias("is_renting"), F.col("s.is_returning").alias("is_returning"))


def parse_station_status(status_polls: DataFrame) -> DataFrame:
    """One typed snapshot row per listed station of each distinct poll.

    ``ts`` is ``last_reported`` as UTC epoch seconds, or the poll's
    ``fetched_at`` when it is missing or 0, so a replayed poll yields the same
    keys. Missing counts are 0, unreadable ones null. Nothing is validated or
    deduplicated here.
    """
    return _explode_status(_status_stations(status_polls))


def _element_reason(s: Column) -> Column:
    return (F.when(s["station_id"].isNull() | (s["station_id"] == ""), F.lit("empty_id"))
            .when((s["bikes"] < 0) | (s["docks"] < 0), F.lit("negative"))
            .when(s["bikes"] + s["docks"] > MAX_STATION_TOTAL, F.lit("too_large")))


def _judged(status_polls: DataFrame) -> DataFrame:
    """Distinct polls with their station arrays and rejection reason (null
    when accepted), judged per document without a shuffle."""
    stations = F.col("stations")
    reasons = F.filter(F.transform(stations, _element_reason), lambda r: r.isNotNull())
    unreadable = F.exists(stations, lambda s: s["bikes"].isNull() | s["docks"].isNull())
    reason = (F.when(F.size(stations) == 0, F.lit("empty")).when(unreadable, F.lit("not_a_number"))
              .otherwise(F.try_element_at(reasons, F.lit(1))))
    return _status_stations(status_polls).withColumn("reason", reason)


def validate_feed(status_polls: DataFrame) -> DataFrame:
    """Verdict per distinct status poll: rejected with the first reason found
    (``empty``, ``not_a_number`` for any unreadable count, then per element in
    list order ``empty_id``, ``negative``, ``too_large``), else accepted."""
    return _judged(status_polls).select(
        "poll_id", "fetched_at", F.size("stations").alias("stations"),
        F.col("reason").isNull().alias("accepted"), "reason")


def accepted_snapshots(status_polls: DataFrame) -> DataFrame:
    """Parsed snapshot rows of the accepted polls only (one parse per poll)."""
    return _explode_status(_judged(status_polls).where(F.col("reason").isNull()))


def fleet_availability(status_polls: DataFrame) -> DataFrame:
    """The whole network at each accepted poll: ``stations``, ``bikes``, ``docks``,
    ``empty_stations`` and ``full_stations``. A station listed again counts by its
    first element."""
    first = (accepted_snapshots(status_polls).groupBy("poll_id", "fetched_at", "station_id")
             .agg(F.min_by(F.struct(F.col("num_bikes_available").alias("bikes"), F.col("num_docks_available").alias("docks")),
                           "pos").alias("s")).select("poll_id", "fetched_at", "s.*"))
    return first.groupBy("poll_id", "fetched_at").agg(
        F.count("*").alias("stations"), F.sum("bikes").alias("bikes"), F.sum("docks").alias("docks"),
        F.count_if(F.col("bikes") == 0).alias("empty_stations"), F.count_if(F.col("docks") == 0).alias("full_stations"))
