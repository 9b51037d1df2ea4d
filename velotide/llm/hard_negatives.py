"""Hard negatives of anchor vectors: rows of other labels that score nearly as high
as the anchor's best rows of its own label.

Vector components x become floor(scale * x), and a score is their inner product.
Every row is stored with its angles to a few reference directions. An anchor's
angle to a row lies between the difference and the sum of their angles to any
reference. For a tile of rows alike in label and direction, that gives a cosine
interval and, times the norms, bounds on all its scores. Only tiles whose bounds
overlap a window of wanted scores are scored, and these exactly.

Rows with a null id, label or vector, or with a null or non-finite component, take
no part; shorter vectors count as if they ended in zeros. Of rows that share an id,
the one with the greatest label and vector counts. Ties go to the smaller id. Inner
products must fit 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.session import shared_dir

FOUND = "anchor long, positive long, rank int, negative long, positive_score long, negative_score long"
REFERENCES = 16
TILE = 128
ANCHORS = 4_096  # sent to all executors at a time


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    starts = np.cumsum(lengths) - lengths
    out[np.repeat(np.arange(len(out)), lengths), np.arange(lengths.sum()) - np.repeat(starts, lengths)] = vectors.flatten()
    return out


def _stack(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    lengths = np.outer(_norms(vectors), _norms(references))
    cosines = _products(vectors, references) / np.where(lengths, lengths, 1)
    return np.arccos(np.clip(cosines, -1, 1))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray

    def bounds(self, angles: np.ndarray, norms: np.ndarray, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score of each anchor (row) with each tile (column).
        The margin covers what rounding adds to angles, cosines and norms."""
        near, far = np.minimum.reduceat(angles, tiles), np.maximum.reduceat(angles, tiles)
        short, long = np.minimum.reduceat(norms, tiles), np.maximum.reduceat(norms, tiles)
        least, most = np.zeros((len(self.ids), len(tiles))), np.full((len(self.ids), len(tiles)), np.pi)
        for own, low, high in zip(self.angles.T[:, :, None], near.T, far.T):
            least = np.maximum(least, np.maximum(own - high, low - own))
            most = np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low))
        size = _norms(self.vectors)[:, None]
        margin = 1 + 1e-6 * size * long
        low, high = np.cos(most), np.cos(least)
        return (size * low * np.where(low > 0, short, long) - margin, size * high * np.where(high > 0, long, short) + margin)


@dataclass
class ScoreWindows:
    """For some anchors, the scores wanted: ``low`` to ``high``, the ``k`` best of them."""

    anchor: np.ndarray  # the anchor's place in the block
    low: np.ndarray
    high: np.ndarray
    k: int
    same_label: bool

    def search(self, anchors: Anchors, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of one partition for each window: ``window``, ``id``, ``score``."""
        bar = self.low.copy()  # lower scores are no longer needed
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            found = [best]
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            vectors, angles = _matrix(batch.column("vector")), _stack(batch.column("angles"))
            tiles = np.arange(0, len(ids), TILE)
            lowest, highest = anchors.bounds(angles, _norms(vectors), tiles)
            for t, start in enumerate(tiles):
                rows = slice(start, start + TILE)
                overlaps = np.flatnonzero((highest[self.anchor, t] >= bar) & (lowest[self.anchor, t] <= self.high)
                                          & self._labels_occur(anchors.labels[self.anchor], labels[rows]))
                if not len(overlaps):
                    continue
                asked, place = np.unique(self.anchor[overlaps], return_inverse=True)
                scores = _products(anchors.vectors[asked], vectors[rows])[place]
                asked = self.anchor[overlaps]
                wanted = (((anchors.labels[asked][:, None] == labels[rows]) == self.same_label)
                          & (anchors.ids[asked][:, None] != ids[rows])
                          & (scores >= bar[overlaps][:, None]) & (scores <= self.high[overlaps][:, None]))
                if scores.shape[1] >= self.k:
                    sure = np.partition(np.where(wanted, scores, np.iinfo(np.int64).min), -self.k, axis=1)[:, -self.k]
                    bar[overlaps] = np.maximum(bar[overlaps], sure)
                    wanted &= scores >= bar[overlaps][:, None]
                window, row = np.nonzero(wanted)
                found.append(np.stack([overlaps[window], ids[rows][row], scores[window, row]]))
            best = self._best(np.concatenate(found, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["window", "id", "score"])

    def _labels_occur(self, wanted: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.isin(wanted, labels) if self.same_label else (wanted != labels.min()) | (wanted != labels.max())

    def _best(self, found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - first < self.k]


def _best_rows(index: DataFrame, anchors: Anchors, windows: ScoreWindows) -> DataFrame:
    """The best rows of the whole index for each window, with their ``rank``."""
    sent = index.sparkSession.sparkContext.broadcast((windows, anchors))

    def search(batches):
        wanted, block = sent.value
        return wanted.search(block, batches)

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (index.select("id", "label", "vector", "angles").mapInArrow(search, "window long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.k))


def angle_index(vectors: DataFrame, is_anchor: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """The rows that take part with their ``angles`` to the references, those alike in
    label and direction next to each other. References are rows picked by a hash of
    their ids; they affect only the speed."""
    numbers = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    references = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").toArrow()
                         .column("vector").combine_chunks())

    def with_angles(batches):
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector")), references)
            columns = {"angles": pa.array(list(angles), pa.list_(pa.float64())), "nearest": pa.array(angles.argmin(axis=1)),
                       "angle": pa.array(angles.min(axis=1))}
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])

    return (rows.groupBy("id").agg(F.max(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
            .mapInArrow(with_angles, "id long, label long, vector array<long>, asks boolean, angles array<double>, "
                                     "nearest long, angle double")
            .sortWithinPartitions("label", "nearest", "angle", "id").checkpoint())


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each row where ``is_anchor`` holds and each of its ``positives`` best rows of
    the same label, the ``negatives`` best rows of other labels that score ``least`` to
    ``most`` percent of the positive: ``anchor``, ``positive``, ``rank`` from 1,
    ``negative``, ``positive_score`` and ``negative_score``.

    Anchors meet the index in blocks of about ``ANCHORS``; each block's result is
    written to the shared folder.
    """
    spark = vectors.sparkSession
    index = angle_index(vectors, is_anchor, key, label, vector, scale)
    blocks = max(1, -(-index.where("asks").count() // ANCHORS))
    out = f"{shared_dir(spark)}/velotide-hard-negatives/{uuid4().hex}"
    whole = np.iinfo(np.int64)
    for block in range(blocks):
        rows = index.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select(
            "id", "label", "vector", "angles").toArrow().combine_chunks()
        ids, labels, numbers, angles = (rows.column(c).combine_chunks() for c in rows.column_names)
        anchors = Anchors(ids.to_numpy(), labels.to_numpy(), _matrix(numbers),
                          _stack(angles))
        every = ScoreWindows(np.arange(len(ids)), np.full(len(ids), whole.min), np.full(len(ids), whole.max), positives, True)
        best = _best_rows(index, anchors, every).toPandas()
        score = best["score"].to_numpy()
        near = ScoreWindows(best["window"].to_numpy(), -(-least * score // 100), most * score // 100, negatives, False)
        pairs = spark.createDataFrame(
            list(zip(range(len(best)), ids.to_numpy()[near.anchor].tolist(), best["id"].tolist(), score.tolist())),
            "window long, anchor long, positive long, positive_score long")
        (_best_rows(index, anchors, near).join(F.broadcast(pairs), "window")
         .select("anchor", "positive", "rank", F.col("id").alias("negative"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{out}/block={block}"))
    return spark.read.schema(FOUND).parquet(out).drop("block")
