"""Keyed merges into partitioned Parquet tables, touching only the partitions
a batch lands in.

Plain Parquet has no MERGE. A merge here reads only the target partitions the
batch touches (a semi join on the partition columns, so the scan is pruned),
applies the keyed upsert or first-write-wins insert to them, writes the result
to a staging folder in the cluster's shared folder, and then replaces exactly
those partitions with dynamic partition overwrite. The target files being read
are never overwritten by the same plan, and the work scales with the batch,
not with the table. One writer per table is assumed; the swap is not atomic
across partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators.merge import insert_new, upsert


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none. Other errors are raised:
    a table that can't be read just now must not pass for a missing one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_missing(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], schema) -> str:
    """Append the batch's rows whose key the table doesn't hold yet. A repeated
    or resumed run therefore adds nothing twice and removes nothing."""
    columns = schema.fieldNames()
    stored = read_if_exists(spark, path, schema)
    new = batch.select(*columns)
    if stored is not None:
        new = new.join(stored.select(*keys), list(keys), "left_anti").select(*columns)
    new.write.mode("append").parquet(path)
    return path


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A partitioned table in its declared column order (partition columns
    would otherwise come last), or an empty one if it does not exist yet."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.fieldNames())


def merge_into(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str],
               partition_cols: Sequence[str], staging_root: str, schema,
               first_write_wins: bool = False, order=None) -> int:
    """Merge ``batch`` into the partitioned table at ``target_path``.

    Returns the number of partitions rewritten. Partition columns must be part
    of the key, so a key never moves between partitions.
    """
    batch = batch.select(*[f.name for f in schema.fields]).persist()
    touched = batch.select(*partition_cols).distinct()
    parts = touched.count()
    if parts == 0:
        batch.unpersist()
        return 0
    target = read_or_empty(spark, target_path, schema)
    current = target.join(F.broadcast(touched), list(partition_cols), "left_semi").select(
        *target.columns)
    merged = (insert_new(current, batch, keys, order) if first_write_wins
              else upsert(current, batch, keys, order))
    staging = f"{staging_root.rstrip('/')}/velotide-staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(*partition_cols).parquet(staging)
    (spark.read.schema(schema).parquet(staging)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(target_path))
    batch.unpersist()
    return parts
