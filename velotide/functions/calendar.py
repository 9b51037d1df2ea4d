"""Calendar and version-stamp expressions (UTC session assumed)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model outputs are versioned by the UTC run time in this form, e.g. 20241231T120000Z.
VERSION_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def day_of_week(col) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6 (Spark's ``weekday``)."""
    return F.weekday(col)


def is_weekend(col) -> Column:
    """1 for Saturday and Sunday, else 0."""
    return (F.weekday(col) >= 5).cast("int")


def hour_ts(date_col, hour_col) -> Column:
    """The UTC timestamp of ``date`` at ``hour`` o'clock."""
    return F.timestamp_add("HOUR", F.col(hour_col) if isinstance(hour_col, str) else hour_col,
                           F.to_timestamp(F.col(date_col) if isinstance(date_col, str) else date_col))


def version_stamp(col) -> Column:
    return F.date_format(col, VERSION_FORMAT)


def version_to_ts(col) -> Column:
    return F.to_timestamp(col, VERSION_FORMAT)


def ts_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ISO text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def parse_utc(value) -> _dt.datetime:
    """Normalise a datetime or ISO text to a naive UTC datetime."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    parsed = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parse_utc(parsed)


def format_version(value) -> str:
    """The version stamp of a UTC time, computed on the driver for a scalar."""
    return parse_utc(value).strftime("%Y%m%dT%H%M%SZ")
