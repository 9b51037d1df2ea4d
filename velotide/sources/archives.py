"""Trip archives: month listing, member directory, header validation, CSV records.

A monthly archive is a zip holding one or more CSV members. The archive's
directory (``archive_members``: archive, member, header_line) decides which
members are data and whether the archive is valid; the split CSV records
(``trip_rows``) carry each record's place as (archive, member, line_no).

``velotide.sources.landed`` reads the zip files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The exact CSV header of a trip archive member: names, order and case, with
# no byte-order mark, quotes or blanks.
TRIP_CSV_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
    "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
    "end_lat", "end_lng", "member_casual",
]
EXPECTED_HEADER = ",".join(TRIP_CSV_COLUMNS)

# A monthly archive key: six digits, then this suffix, matched case-sensitively
# over the whole key.
MONTHLY_KEY_PATTERN = r"^([0-9]{6})-rivercycle-tripdata\.zip$"


def is_data_member(member: Column) -> Column:
    """A member holds trip records when its name ends in ``.csv`` (any case)
    and no path segment is ``__MACOSX``."""
    return (F.lower(member).endswith(".csv")
            & ~F.array_contains(F.split(member, "/"), "__MACOSX"))


def data_members(archive_members: DataFrame) -> DataFrame:
    """(archive, member, header_line) of every data member, one row each."""
    return (archive_members
            .where(is_data_member(F.col("member")))
            .select("archive", "member", "header_line")
            .dropDuplicates(["archive", "member"]))


def archive_verdicts(archive_members: DataFrame) -> DataFrame:
    """One row per archive: (archive, reason, member, header_line).

    ``reason`` is null for a valid archive, ``no_csv_member`` when it has no
    data member, else ``bad_header`` with the first data member (in byte order
    of its name) whose header differs from the expected one in any way.
    """
    good = F.col("header_line").eqNullSafe(F.lit(EXPECTED_HEADER))
    per_archive = (archive_members
                   .select("archive", "member", "header_line",
                           is_data_member(F.col("member")).alias("is_data"))
                   .groupBy("archive")
                   .agg(F.count_if("is_data").alias("data_members"),
                        F.min(F.when(F.col("is_data") & ~good,
                                     F.struct("member", "header_line"))).alias("bad")))
    return per_archive.select(
        "archive",
        F.when(F.col("data_members") == 0, F.lit("no_csv_member"))
         .when(F.col("bad").isNotNull(), F.lit("bad_header")).alias("reason"),
        F.col("bad.member").alias("member"),
        F.col("bad.header_line").alias("header_line"))


def invalid_archives(archive_members: DataFrame) -> DataFrame:
    """Archives to quarantine, with the reason and the offending member."""
    return archive_verdicts(archive_members).where(F.col("reason").isNotNull())


def valid_data_members(archive_members: DataFrame) -> DataFrame:
    """(archive, member) of the data members of valid archives."""
    valid = archive_verdicts(archive_members).where(F.col("reason").isNull()).select("archive")
    return data_members(archive_members).join(valid, "archive", "left_semi").select(
        "archive", "member")


def unpack_trip_archives(archive_members: DataFrame, trip_rows: DataFrame) -> DataFrame:
    """Data members of each archive in read order, with their record counts.

    ``member_order`` ranks member names within an archive in byte order;
    ``records`` counts the member's split records, repeats included. Archives
    without a data member yield no rows here; ``invalid_archives`` reports them.
    """
    members = data_members(archive_members)
    counts = trip_rows.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("records"))
    order = Window.partitionBy("archive").orderBy("member")
    return (members.join(counts, ["archive", "member"], "left")
            .select("archive", "member",
                    F.row_number().over(order).alias("member_order"),
                    "header_line",
                    F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records")))


def read_trips_csv(archive_members: DataFrame, trip_rows: DataFrame) -> DataFrame:
    """The records of valid archives' data members, all columns unchanged.

    Invalid archives contribute nothing; repeated rides are kept. The member
    directory is tiny next to the records, so the semi join is planned as a
    broadcast by Spark's size check and the records are never shuffled here.
    """
    return trip_rows.join(valid_data_members(archive_members), ["archive", "member"],
                          "left_semi")


def available_months(archive_keys: DataFrame, key_pattern: str = MONTHLY_KEY_PATTERN) -> DataFrame:
    """Distinct months offered as monthly archives by a bucket listing."""
    month = F.regexp_extract("key", key_pattern, 1)
    return (archive_keys.where(F.col("key").rlike(key_pattern))
            .select(month.alias("yyyymm")).distinct())
