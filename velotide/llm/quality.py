"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded
sample of labelled texts and scores every text as a sparse dot product.

Tokens are runs of letters and digits and runs of other signs; a token equal to
the one before it counts as a placeholder, so repetition is learned once for all
words. Single tokens and pairs are hashed into a fixed table. A text without
tokens, or null, gets the score of the intercept alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm.words import BASE, mix, split_words, text_blocks

SAMPLE_ROWS = 6_000   # labelled texts the model is fitted on, at most
TABLE_BITS = 18
KINDS = np.full(256, 2, np.uint8)
KINDS[[0x20, *range(0x09, 0x0E)]] = 0
KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
REPEATED = np.uint64(0x5851F42D4C957F2D)


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each text's tokens and token pairs, and where each text begins."""
    words = split_words(data, offsets, KINDS)
    tokens = words.hashes()
    same = np.zeros(len(tokens), bool)
    same[1:] = tokens[1:] == tokens[:-1]
    tokens[same] = REPEATED
    before = np.roll(tokens, 1)
    before[words.bounds[:-1][words.counts() > 0]] = 0
    places = np.empty(2 * len(tokens), np.int64)
    shift = np.uint64(64 - TABLE_BITS)
    places[::2] = mix(tokens) >> shift
    places[1::2] = mix(before * np.uint64(BASE) + tokens) >> shift
    return places, 2 * words.bounds


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 4, rate: float = 10.0,
        floor: float = 0.1, l1: float = 1e-4, l2: float = 1e-4) -> QualityModel:
    """One update per text and pass, in the given order."""
    z, n = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    intercept = float(np.log(share / (1 - share)))
    rows = []
    for data, offsets in text_blocks(texts):
        places, bounds = features(data, offsets)
        for a, b in zip(bounds, bounds[1:]):
            at, count = np.unique(places[a:b], return_counts=True)
            rows.append((at, count / max(b - a, 1)))

    def weight(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((floor + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for (at, value), label in zip(rows, labels):
            w = weight(at)
            guess = 1 / (1 + np.exp(-np.clip((w * value).sum() + intercept, -30, 30)))
            slope = (guess - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
            n[at] += slope**2
            intercept -= 0.01 * (guess - label)
    return QualityModel(weight(np.arange(1 << TABLE_BITS)).astype(np.float32), intercept)


def train(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``sample_rows`` labelled texts, drawn by a hash of their key.

    Rows with a null key, text or label take no part. Without any labelled
    text every score is 0.5. The texts stay on an executor; only the weights return.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("key"), "key").limit(sample_rows))
    sample = (texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .where(F.col("text").isNotNull())
              .join(F.broadcast(drawn), "key")  # at most sample_rows small rows
              .orderBy(F.xxhash64("key"), "key").limit(sample_rows).select("text", "label"))

    def fitted(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        model = fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([float(model.intercept)])],
                                         ["weights", "intercept"])

    row = sample.coalesce(1).mapInArrow(fitted, "weights binary, intercept double").first()
    if row is None:
        return fit(pa.array([], pa.string()), np.zeros(0))
    return QualityModel(np.frombuffer(row["weights"], np.float32), row["intercept"])


def score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for data, offsets in text_blocks(texts):
            places, bounds = features(data, offsets)
            total = np.concatenate([[0.0], np.cumsum(shared.value.weights[places], dtype=float)])
            sums = total[bounds[1:]] - total[bounds[:-1]]
            margin = sums / np.maximum(np.diff(bounds), 1) + shared.value.intercept
            scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(scores))

    return of(text)
