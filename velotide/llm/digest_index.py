"""Exact duplicates of texts, within a batch and against all earlier batches.

A persistent index holds the SHA-256 of every text seen so far, in a table that is
bucketed and sorted by digest. A batch is reduced to one row per digest, a
sort-merge anti join against the index finds the digests that are new, and these
are appended. The index itself is never shuffled.

Of equal texts in a batch, the row with the greatest key stays, one of them if
several rows share that key; null keys come last. None stays if an earlier batch
had the text. A null text counts as an empty one. A batch that is run again under
its name after a failure gets the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.sources.store import read_if_exists

BUCKET_ROWS = 4_000_000  # digests of the first batch per bucket
FREQUENT = 1_000         # a text with over 1/FREQUENT of a batch's rows is joined by broadcast


class DigestIndex:
    """The digests below ``path``, a folder that all executors reach. One batch at
    a time may be added."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.name = f"digests_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def open(self, key_type: str, rows: int) -> DataFrame:
        """The table of ``digest``, ``key`` and ``batch``; a new one gets buckets
        for a first batch of ``rows`` rows."""
        layout = read_if_exists(self.spark, f"{self.path}/layout", "buckets int")
        if layout is None:
            layout = self.spark.range(1).select(F.lit(max(8, rows // BUCKET_ROWS)).alias("buckets"))
            layout.write.parquet(f"{self.path}/layout")
        location = f"{self.path}/digests".replace("'", "\\'")
        self.spark.sql(f"""create table if not exists {self.name} (digest binary, key {key_type}, batch string)
                           using parquet clustered by (digest) sorted by (digest)
                           into {layout.first()["buckets"]} buckets location '{location}'""")
        return self.spark.table(self.name)

    def append(self, digests: DataFrame) -> DataFrame:
        digests.select("digest", "key", "batch").write.insertInto(self.name)
        return self.spark.table(self.name)


def mark_duplicates(texts: DataFrame, index: DigestIndex, batch: str, key: str = "doc_id", text: str = "text",
                    carry: Sequence[str] = (), found: str = "duplicate") -> DataFrame:
    """One row per row of ``texts``: its ``carry`` columns and a struct ``found`` of
    ``key``, ``keep`` (the key of the row that stays), ``copies`` (how many rows of
    the batch have the text), ``kept`` and ``digest``."""
    spark = texts.sparkSession
    # Written once, so that the numbers given to the rows hold for all that follows.
    rows = texts.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in carry]).alias("carried"),
                        F.col(f"`{key}`").alias("key"),
                        F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)).alias("digest"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    total = rows.count()
    stored = index.open(rows.schema["key"].dataType.simpleString(), total)
    groups = (rows.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("last"), F.count("*").alias("copies"))
              .checkpoint())
    unseen = groups.join(stored.hint("merge"), "digest", "left_anti")
    stored = index.append(unseen.select("digest", "last.key", F.lit(batch).alias("batch")))
    decided = groups.join(stored.hint("merge"), "digest").select(
        "digest", "copies", F.col("key").alias("keep"),
        F.when(F.col("batch") == batch, F.col("last.row")).alias("keep_row")).checkpoint()
    # Fewer than FREQUENT texts can be frequent, so they always fit a broadcast, and
    # their rows stay where they are.
    frequent = F.broadcast(decided.where(F.col("copies") > total / FREQUENT))
    joined = rows.join(frequent, "digest").unionByName(
        rows.join(frequent, "digest", "left_anti").join(decided.where(F.col("copies") <= total / FREQUENT), "digest"))
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))
    return joined.select(*[F.col("carried")[c].alias(c) for c in carry],
                         F.struct("key", "keep", "copies", kept.alias("kept"), "digest").alias(found))


def drop_duplicates(texts: DataFrame, index: DigestIndex, batch: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The rows of ``texts`` that stay, with all their columns."""
    found = "duplicate"
    while found in texts.columns:
        found += "_"
    return mark_duplicates(texts, index, batch, key, text, texts.columns, found).where(
        F.col(found)["kept"]).select(*[F.col(f"`{c}`") for c in texts.columns])
