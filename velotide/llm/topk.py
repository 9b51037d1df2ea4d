"""Exact top-k search by integer inner product over an impact-ordered index.

Vector components x become floor(scale * x). Rows are spread over index parts;
in a part, each dimension's rows are grouped into posting segments of equal
quantised impact. A query works through the segments by descending impact and
adds up what each row has surely earned. It stops only once the most that the
segments still to come can add shows that all but a few rows are out, and then
scores those few exactly. Queries meet every part in blocks, and the parts'
results are merged.

Vectors that are null or hold null or non-finite components take no part; shorter
vectors count as if they ended in zeros. Ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 8_192
QUERY_BLOCK = 256
LEVELS = 32      # impact levels of a dimension
STEPS = 8        # proofs tried while the segments are worked through
FEW = 0.25       # share of a part's rows that is cheaper to score than to narrow down


@dataclass
class ImpactIndex:
    ids: np.ndarray
    values: np.ndarray    # row, dimension
    postings: np.ndarray  # the rows of each dimension by rising level
    cuts: np.ndarray      # dimension and level: where its segment begins in postings
    lowest: np.ndarray    # dimension: its least component
    width: np.ndarray     # dimension: how many components share a level

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> "ImpactIndex":
        lowest = values.min(axis=0)
        width = (values.max(axis=0) - lowest) // LEVELS + 1
        level = ((values - lowest) // width + LEVELS * np.arange(values.shape[1])).T.ravel()
        postings = np.argsort(level, kind="stable") % len(ids)
        cuts = np.searchsorted(np.sort(level), np.arange(LEVELS * values.shape[1] + 1))
        return cls(ids, values, postings, cuts, lowest, width)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of the part's best k rows, the query's own row left out."""
        own = self.ids == query_id
        possible = np.flatnonzero(~own)
        if len(possible) > k:
            # What a row in each segment earns at least, above the dimension's worst level,
            # and how much more it can have earned over all dimensions.
            level = np.arange(LEVELS)
            earns = np.abs(query * self.width)[:, None] * np.where(query[:, None] >= 0, level, level[::-1])
            slack = np.abs(query * (self.width - 1)).sum()
            earned = np.zeros(len(self.ids))
            for batch in np.array_split(np.argsort(-earns, axis=None, kind="stable"), STEPS)[:-1]:
                begin, end = self.cuts[batch], self.cuts[batch + 1]
                rows = np.concatenate([self.postings[a:b] for a, b in zip(begin.tolist(), end.tolist())])
                earned += np.bincount(rows, np.repeat(earns.ravel()[batch], end - begin), len(earned))
                earns.ravel()[batch] = 0
                to_come = earns.max(axis=1).sum()
                bar = np.partition(earned[~own], -k)[-k]
                possible = np.flatnonzero((earned + slack + to_come >= bar) & ~own)
                if len(possible) <= max(FEW * len(earned), 4 * k):
                    break
        scores = self.values[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _search_part(part: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(part) and len(queries):
        width = max(part["vector"].str.len().max(), queries["vector"].str.len().max())
        index = ImpactIndex.build(part["id"].to_numpy(), _matrix(part["vector"], width))
        for query_id, query in zip(queries["id"], _matrix(queries["vector"], width)):
            ids, scores = index.search(query_id, query, k)
            found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k best other rows for each row where ``is_query`` holds: ``query_id``,
    ``rank`` from 1, ``key`` and ``score``. Rows with a null key take no part;
    of rows with the same key, the one with the greatest vector counts."""
    numbers = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("asks"))
            .groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")))
    parts = max(1, -(-vectors.count() // PART_ROWS))
    blocks = max(1, -(-vectors.where(is_query).count() // QUERY_BLOCK))
    index = (rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (rows.where("asks").select("id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
                                         .cast("int").alias("block"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = (index.groupBy("part", "block").cogroup(queries.groupBy("part", "block"))
             .applyInPandas(lambda part, asked: _search_part(part, asked, k), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
