"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every
    node in the columns ``a`` and ``b`` of ``links``.

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing moves. That takes a
    few rounds for short chains and about the logarithm of the length for long
    ones. Each round is checkpointed.
    """
    edges = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where(
        "low < high").distinct().checkpoint()
    before = None
    while (now := _mark(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("least"))
        larger = (edges.join(least, "low").select(F.col("least").alias("low"), "high").where("low < high").distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        edges = (larger.join(least, "high").where("low <> least").select(F.col("least").alias("low"), F.col("low").alias("high"))
                 .unionByName(least.select(F.col("least").alias("low"), "high")).distinct().checkpoint())
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
