"""The ledger of loaded trip months, and choosing what the backfill loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.calendar import parse_utc, ts_literal
from velotide.operators.merge import upsert
from velotide.sources.archives import archive_verdicts, available_months

DEFAULT_AS_OF = _dt.datetime(2025, 1, 15)
DEFAULT_LOOKBACK = 12
ARCHIVE_SUFFIX = "-rivercycle-tripdata.zip"


def month_window(spark, as_of=DEFAULT_AS_OF, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """The ``lookback`` full calendar months before ``as_of``'s month, as yyyymm."""
    first = F.trunc(F.to_date(ts_literal(parse_utc(as_of))), "MM")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("i")).select(
        F.date_format(F.add_months(first, -F.col("i")), "yyyyMM").alias("yyyymm"))


def with_month_bounds(months: DataFrame) -> DataFrame:
    """Add the half-open UTC bounds [month_start, month_end) of each yyyymm."""
    start = F.to_date(F.col("yyyymm"), "yyyyMM")
    return months.select("yyyymm", start.alias("month_start"),
                         F.add_months(start, 1).alias("month_end"))


def missing_months(spark, archive_keys: DataFrame, loaded: DataFrame, as_of=DEFAULT_AS_OF,
                   lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Recent full months the bucket offers that the ledger has not loaded.

    The ledger decides, not trip dates, because archives overlap month ends.
    """
    window = month_window(spark, as_of, lookback)
    offered = window.intersect(available_months(archive_keys))
    return with_month_bounds(offered.subtract(loaded.select("yyyymm")))


def archive_month(col="archive"):
    return F.regexp_extract(F.col(col), r"^([0-9]{6})-", 1)


def loadable_months(months: DataFrame, archive_members: DataFrame) -> DataFrame:
    """Months whose monthly archive is valid (an invalid one stays missing)."""
    valid = archive_verdicts(archive_members).where(F.col("reason").isNull()).select(
        F.col("archive"))
    monthly = months.select("yyyymm", "month_start", "month_end",
                            F.concat("yyyymm", F.lit(ARCHIVE_SUFFIX)).alias("archive"))
    return monthly.join(valid, "archive", "left_semi")


def record_loaded_months(loaded: DataFrame, months: DataFrame, records: DataFrame,
                         loaded_at=DEFAULT_AS_OF) -> DataFrame:
    """The ledger after upserting one row per newly loaded month.

    ``months`` are the loadable months with their ``archive``; ``records`` are
    the valid trip records. ``row_count`` counts the records read from the
    month's archive, repeats included.
    """
    counts = records.groupBy("archive").agg(F.count(F.lit(1)).alias("n"))
    rows = months.join(counts, "archive", "left").select(
        "yyyymm", F.coalesce("n", F.lit(0)).cast("int").alias("row_count"),
        ts_literal(parse_utc(loaded_at)).alias("loaded_at"))
    return upsert(loaded.select("yyyymm", "row_count", "loaded_at"), rows, ["yyyymm"])


def refresh_range(months: DataFrame) -> DataFrame:
    """One row (start, end): first day of the earliest month to the first day
    after the latest, covering any gaps between them; nulls if none."""
    return months.agg(F.min("month_start").alias("start"), F.max("month_end").alias("end"))
