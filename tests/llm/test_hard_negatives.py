"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotide.llm import hard_negatives as mined

VECTORS = "vec_id long, embedding array<float>, label int"


def _every_pair(rows, scale=256):
    vectors = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            numbers = [math.floor(scale * float(np.float32(x))) for x in vector]
            vectors[key] = max(vectors.get(key, (label, numbers)), (label, numbers))
    out = []
    for anchor, (label, own) in vectors.items():
        if anchor % 3:
            continue
        scores = sorted(((-sum(a * b for a, b in zip(own, v)), k, other) for k, (other, v) in vectors.items() if k != anchor))
        for positive, key, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out += [(anchor, key, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def _mine(frame):
    return sorted(tuple(r) for r in mined.hard_negatives(frame, F.col("vec_id") % 3 == 0).collect())


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(mined, "ANCHORS", 90)  # several blocks
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 7))
    rows = []
    for i in range(700):
        vector = (centres[rng.integers(6)] + rng.normal(size=7) * rng.choice([0.01, 0.3, 1])) * rng.choice([0.1, 1, 4])
        rows.append((i, [float(x) for x in vector], int(rng.integers(3))))
    rows += [(900 + i, rows[3][1], i % 3) for i in range(40)]  # one vector many times
    rows += [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")] * 7, 1), (1003, [float("inf")], 1),
             (1004, [1.0] * 7, None), (None, [1.0] * 7, 1), (1005, [0.0] * 7, 1), (1006, [], 2), (1008, [1.0, 2.0], 0),
             (0, rows[5][1], 2), rows[6], (1011, [3.0] * 9, 0)]
    assert _mine(spark.createDataFrame(rows, VECTORS).repartition(6)) == _every_pair(rows)


@pytest.mark.parametrize("rows", [[], [(3, [1.0], 1)], [(3, [1.0], 1), (4, [2.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]])
def test_few_rows_have_no_negatives(spark, rows):
    assert _mine(spark.createDataFrame(rows, VECTORS)) == _every_pair(rows) == []


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(900, 5)) * rng.choice([1, 300], (900, 1))).astype(np.int64)
    rows[::50] = 0
    references = rows[1:9]
    anchors = mined.Anchors(np.arange(900), np.zeros(900), rows, mined._angles(rows, references))
    order = np.lexsort((anchors.angles.min(axis=1), anchors.angles.argmin(axis=1)))
    tiles = np.arange(0, 900, 20)
    low, high = anchors.bounds(anchors.angles[order], mined._norms(rows[order]), tiles)
    scores = (rows @ rows[order].T).reshape(900, -1, 20)
    assert (scores.min(axis=2) >= low).all() and (scores.max(axis=2) <= high).all()
    assert (high < 0).any() and (low > 0).any()  # they do rule tiles out
