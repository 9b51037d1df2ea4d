"""Loaders shared by the plans: stored tables and the tables derived from them.

A plan function takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and composes operators. ``trips`` and hourly demand are derived
here exactly as the trip backfill stores them, so every report computes over
the same trips table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import demand as demand_ops
from velotide.operators.trips import trips_from_records
from velotide.session import apply_runtime_defaults
from velotide.sources import archives
from velotide.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_runtime_defaults(spark)
    return read_table(spark, base_dir, name)


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip records of valid archives (every column, repeats kept)."""
    return archives.read_trips_csv(table(spark, base_dir, "archive_members"),
                                   table(spark, base_dir, "trip_rows"))


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored trips table: one row per ride id from valid archives."""
    return trips_from_records(valid_records(spark, base_dir))


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "station_registry")


def hourly_demand(spark: SparkSession, base_dir: str,
                  start=demand_ops.DEFAULT_START, end=demand_ops.DEFAULT_END) -> DataFrame:
    """Hourly station demand over ``[start, end)`` from the stored trips."""
    return demand_ops.hourly_station_demand(trips(spark, base_dir), stations(spark, base_dir),
                                            start, end)
