"""Column expressions shared by the operators. All are Spark built-ins."""

from velotide.functions.calendar import (
    day_of_week, format_version, hour_ts, is_weekend, parse_utc, ts_literal, version_stamp,
    version_to_ts)

__all__ = ["day_of_week", "format_version", "hour_ts", "is_weekend", "parse_utc", "ts_literal",
           "version_stamp", "version_to_ts"]
