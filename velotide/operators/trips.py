"""Trips: one stored row per ride, and the station codes the trip records carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRIP_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_id",
                "end_station_id", "member_casual"]
RECORD_ORDER = ["archive", "member", "line_no"]


def trips_from_records(records: DataFrame) -> DataFrame:
    """One trip per non-null ride id; the record with the least
    (archive, member, line_no) wins. Seven of the thirteen fields are kept.

    Each task drops the repeats that it sees before records are shuffled, and only the
    fields that are read later travel.
    """
    order = Window.partitionBy("ride_id").orderBy(*RECORD_ORDER)
    rides = records.where(F.col("ride_id").isNotNull()).select(*RECORD_ORDER, *TRIP_COLUMNS)
    return rides.withColumn("turn", F.row_number().over(order)).where("turn = 1").select(*TRIP_COLUMNS)


def append_trips(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Trips of ``records`` whose ride id is not stored yet (first write wins).

    Only the stored ``ride_id`` column is read for the anti join, because
    archives overlap month ends and a ride may already be stored from the
    neighbouring month's archive.
    """
    fresh = trips_from_records(records)
    return fresh.join(stored.select("ride_id"), "ride_id", "left_anti").select(*TRIP_COLUMNS)


def trip_station_codes(records: DataFrame) -> DataFrame:
    """Each station code seen in trip records with the first name that came with it.

    Start and end pairs with a code and a name are ordered by
    (archive, member, line_no, side), starts before ends within a record.
    """
    pairs = records.select(
        *RECORD_ORDER,
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.col("start_station_id").alias("code"),
                     F.col("start_station_name").alias("name")),
            F.struct(F.lit(1).alias("side"), F.col("end_station_id").alias("code"),
                     F.col("end_station_name").alias("name")))))
    pairs = pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull())
    return (pairs.groupBy("code")
            .agg(F.min_by("name", F.struct(*RECORD_ORDER, "side")).alias("name")))
