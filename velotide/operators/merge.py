"""Keyed merges over DataFrames: first-write-wins inserts and upserts.

Stored tables are plain Parquet, which has no MERGE. Both operators compute
the table after the merge as a DataFrame; callers write it (see
``velotide.sources.store``). Both are idempotent: applying the same batch twice
gives the same table.

Deduplication uses a grouped ``min_by`` / ``max_by`` over a struct, which Spark
runs as a partial aggregate: duplicates of a hot key collapse on the map side
before the shuffle, so one key holding a large share of rows never lands whole
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the least ``order`` tuple."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*values), _order_struct(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), _order_struct(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
             order: Sequence[str | Column] | None = None) -> DataFrame:
    """Batch rows whose key is not stored yet; first batch row per key wins.

    Only the key columns of the target are read, so the anti join prunes the
    stored table down to its key columns at the scan.
    """
    if order is not None:
        batch = first_per_key(batch, keys, order)
    else:
        batch = batch.dropDuplicates(list(keys))
    return batch.join(target.select(*keys), list(keys), "left_anti").select(*batch.columns)


def insert_new(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               order: Sequence[str | Column] | None = None) -> DataFrame:
    """The target after a first-write-wins insert of ``batch``."""
    added = new_rows(target, batch, keys, order).select(*target.columns)
    return target.unionByName(added)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str | Column] | None = None) -> DataFrame:
    """The target after a last-write-wins upsert of ``batch``.

    A batch row replaces the stored row with its key as a whole, so an
    incoming NULL overwrites a stored value. When ``order`` is given the batch
    is first reduced to its last row per key. Stored rows whose key is absent
    from the batch are kept unchanged; nothing is deleted.
    """
    if order is not None:
        batch = last_per_key(batch, keys, order)
    else:
        batch = batch.dropDuplicates(list(keys))
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(batch)
