"""Stored tables that are changed in place, one partition at a time, without ever
overwriting what is being read.

Each partition has two places. A change reads the current one and writes the other,
with a higher version. A partition appears there by one rename, so a job that is
stopped leaves the table as it was before or after the change, and one that is
repeated gives the same table. Old versions are overwritten by the next change, so
the table never takes more than twice its size, however often it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from velotide.sources.store import read_if_exists


class SwapTable:
    """The table at ``path`` with the columns of ``schema``, in partitions named by the
    text ``part``, a function of the row's key. One job at a time may change it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.part = F.lit("all") if part is None else part
        self._stored = StructType([*schema.fields, StructField("version_", LongType()), StructField("place_", IntegerType()),
                                   StructField("part_", StringType())])

    def _places(self, before: int | None = None) -> dict[str, tuple[int, int]]:
        """Each partition's current version and place."""
        rows = read_if_exists(self.spark, self.path, self._stored)
        if rows is None:
            return {}
        if before is not None:
            rows = rows.where(F.col("version_") < before)
        found = rows.groupBy("part_").agg(F.max(F.struct("version_", "place_")).alias("now")).select("part_", "now.*")
        return {part: (version, place) for part, version, place in found.collect()}

    def versions(self) -> dict[str, int]:
        """The version in which each partition last changed."""
        return {part: version for part, (version, _) in self._places().items()}

    def version(self) -> int:
        """The highest version, 0 for a table that was never written."""
        return max(self.versions().values(), default=0)

    def parts(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` fall in."""
        return [r.part_ for r in rows.select(self.part.alias("part_")).distinct().collect()]

    def read(self, parts: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its ``parts``, as it was ``before`` a version or is now."""
        places = {p: now for p, now in self._places(before).items() if parts is None or p in parts}
        if not places:
            return self.spark.createDataFrame([], self.schema)
        current = F.lit(False)
        for place in (0, 1):
            current |= (F.col("place_") == place) & F.col("part_").isin([p for p, now in places.items() if now[1] == place])
        return self.spark.read.schema(self._stored).parquet(self.path).where(current).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Put ``rows`` in the place of the partitions that they fall in. A repeated
        change gives the ``version`` that it gave before."""
        places = self._places(version)
        version = version or 1 + max((v for v, _ in places.values()), default=0)
        stored = rows.select(*self.schema.fieldNames(), F.lit(version).cast("long").alias("version_"), self.part.alias("part_"))
        second = [part for part, (_, place) in places.items() if place == 0]
        (stored.withColumn("place_", F.when(F.col("part_").isin(second), 1).otherwise(0))
         .hint("rebalance", "part_").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place_", "part_").parquet(self.path))
