"""Read the stored tables of a warehouse folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Declaring the schema skips inference, and lets Parquet prune columns and
    push filters down to the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
