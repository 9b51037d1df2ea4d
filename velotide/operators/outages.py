"""Spells in which stations stood without bikes or without free docks, and what they cost.

A station's snapshots are read in order, in one sort per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.calendar import day_of_week

MICROS_PER_MINUTE = 60_000_000
OUTAGES = {"stockout": "num_bikes_available", "overflow": "num_docks_available"}


def _minutes(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def outage_episodes(snapshots: DataFrame) -> DataFrame:
    """The longest runs of snapshots that show an outage: ``station_id``, ``risk_type``,
    ``started_at``, ``ended_at`` (the next snapshot; null while the outage lasts),
    ``snapshots`` and ``minutes``."""
    order = Window.partitionBy("station_id").orderBy("ts")
    # Snapshots of one run have seen the same number of snapshots without the outage.
    marks = [F.struct(F.lit(kind).alias("risk_type"), (F.col(count) == 0).alias("out"),
                      F.count_if(F.col(count) != 0).over(order).alias("run")) for kind, count in OUTAGES.items()]
    rows = snapshots.select("station_id", "ts", F.lead("ts").over(order).alias("next"), F.array(*marks).alias("marks"))
    runs = (rows.select("station_id", "ts", "next", F.inline("marks")).where("out").groupBy("station_id", "risk_type", "run")
            .agg(F.min("ts").alias("started_at"), F.max_by("next", "ts").alias("ended_at"), F.count("*").alias("snapshots")))
    return runs.select("station_id", "risk_type", "started_at", "ended_at", "snapshots",
                       _minutes(F.col("started_at"), F.col("ended_at")).alias("minutes"))


def flag_lead_time(flags: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each risk flag with ``outage_at``, the station's first snapshot at or after it that
    shows the flagged outage, and ``lead_minutes`` until then; null if there is none.

    Flags and snapshots are sorted together, latest first, so that the last outage
    seen on the way back is the next one in time.
    """
    outages = [F.when(F.col(count) == 0, F.col("ts")).alias(kind) for kind, count in OUTAGES.items()]
    flag = F.struct("risk_type", "model_version", "severity_score").alias("flag")
    rows = (snapshots.select("station_id", "ts", *outages).where("stockout is not null or overflow is not null")
            .unionByName(flags.select("station_id", "ts", flag), allowMissingColumns=True))
    later = Window.partitionBy("station_id").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, 0)
    found = rows.select("station_id", "ts", "flag", *[F.min(kind).over(later).alias(kind) for kind in OUTAGES]).where("flag is not null")
    at = F.coalesce(*[F.when(F.col("flag.risk_type") == kind, F.col(kind)) for kind in OUTAGES])
    return found.withColumn("outage_at", at).select(
        "station_id", "ts", "flag.*", "outage_at", _minutes(F.col("ts"), F.col("outage_at")).alias("lead_minutes"))


def known_hours(snapshots: DataFrame) -> DataFrame:
    """How long each clock hour of a station is known, and how long it had no bikes, in
    microseconds: ``station_id``, ``date``, ``hour``, ``known``, ``empty``. A snapshot
    holds until the station's next one."""
    order = Window.partitionBy("station_id").orderBy("ts")
    spans = snapshots.select("station_id", "ts", F.lead("ts").over(order).alias("next"),
                             (F.col("num_bikes_available") == 0).alias("no_bikes")).where("next > ts")
    # Neighbouring snapshots that agree make one span, so that few rows are spread over hours.
    spans = spans.withColumn("changed", ~F.col("no_bikes").eqNullSafe(F.lag("no_bikes").over(order)))
    spans = (spans.withColumn("run", F.count_if("changed").over(order)).groupBy("station_id", "run", "no_bikes")
             .agg(F.min("ts").alias("ts"), F.max("next").alias("next")))
    hours = spans.select("*", F.explode(F.sequence(F.date_trunc("hour", "ts"), F.date_trunc("hour", "next"),
                                                   F.expr("interval 1 hour"))).alias("at"))
    held = (F.unix_micros(F.least("next", F.timestamp_add("HOUR", F.lit(1), "at"))) - F.unix_micros(F.greatest("ts", "at")))
    return (hours.groupBy("station_id", F.to_date("at").alias("date"), F.hour("at").alias("hour"))
            .agg(F.sum(held).alias("known"), F.sum(F.when(F.col("no_bikes"), held).otherwise(0)).alias("empty")))


def lost_rides(snapshots: DataFrame, demand: DataFrame) -> DataFrame:
    """Departures lost in hours that a station spent partly without bikes: the mean of its
    undisturbed hours of the same weekday and hour, times the share of the hour. Only
    dates that ``demand`` covers count; a known hour without a row had no departures."""
    hours = (known_hours(snapshots).join(F.broadcast(demand.select("date").distinct()), "date", "left_semi")
             .join(demand.select("station_id", "date", "hour", "departures"), ["station_id", "date", "hour"], "left"))
    undisturbed = (F.col("known") == 60 * MICROS_PER_MINUTE) & (F.col("empty") == 0)
    slot = Window.partitionBy("station_id", "hour", day_of_week("date"))
    usual = F.avg(F.when(undisturbed, F.coalesce("departures", F.lit(0)))).over(slot)
    empty = F.col("empty") / MICROS_PER_MINUTE
    return (hours.select("station_id", "date", "hour", empty.alias("empty_minutes"), usual.alias("usual_departures"))
            .where("empty_minutes > 0").withColumn("lost_departures", F.col("usual_departures") * F.col("empty_minutes") / 60))
