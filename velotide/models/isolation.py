"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest. The fit is split the Spark way:

1. Sampling. Each tree needs ``m = min(256, n)`` rows drawn without
   replacement. A hash of the row key keeps about four times ``m`` rows per
   tree; per tree, the ``m`` smallest hashes win. With few rows, a row is
   hashed once for each tree. With many, one hash decides which tree, if any,
   a row may go to, so the work per row doesn't grow with the trees. Hashing
   the row key (not its position) makes the sample independent of
   partitioning and of task retries.
2. Building. ``groupBy("tree").applyInPandas`` grows each tree from its
   sample on an executor; a tree has at most ``2m - 1`` nodes.
3. Scoring. The trees (model parameters, bounded by ``trees * (2m - 1)``
   nodes) are broadcast and every row is scored in Arrow batches with
   ``mapInPandas``.

A row's path length in a tree is its leaf depth plus ``c(leaf size)``, with
``c(k) = 2(ln(k - 1) + 0.5772156649) - 2(k - 1)/k``, ``c(2) = 1``, ``c(1) = 0``.
The anomaly score is ``s = 2^(-mean path / c(m))`` and the decision is
``0.5 - s``: negative means outlier.
"""

from __future__ import annotations

import sys

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from pyspark import cloudpickle

# Executor-side functions of this module travel with their tasks by value, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType())])


def average_path_length(k):
    """c(k): mean path length of an unsuccessful search in a binary tree of k items."""
    import numpy as np
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    out[k == 2] = 1.0
    return out


def _grow(X, rng, max_depth):
    """Grow one isolation tree from sample ``X``; returns node rows
    (node, feature, threshold, left, right, size, depth).

    A node splits a randomly chosen feature that still varies in it, at a
    uniform point between its minimum and maximum; it becomes a leaf at the
    depth limit, with one row, or when no feature varies.
    """
    import numpy as np
    nodes = []
    stack = [(np.arange(len(X)), 0, 0)]
    next_id = 1
    while stack:
        idx, depth, node = stack.pop()
        varying = np.array([], dtype=int)
        if len(idx) > 1 and depth < max_depth:
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append((node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = int(rng.choice(varying))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((node, f, thr, left, right, len(idx), depth))
        stack.append((idx[~go_left], depth + 1, right))
        stack.append((idx[go_left], depth + 1, left))
    return nodes


def _build_trees(features, max_depth, seed):
    def build(pdf):
        import numpy as np
        import pandas as pd
        tree = int(pdf["tree"].iloc[0])
        X = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = _grow(X, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right",
                                          "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int32",
                           "depth": "int32"})
    return build


def fit_isolation_forest(rows: DataFrame, features: list[str], key: list[str],
                         num_trees: int = 200, max_samples: int = 256, seed: int = 0,
                         oversample: float = 4.0) -> tuple[DataFrame, int]:
    """Fit the trees on ``rows``; returns (tree node table, m).

    ``key`` identifies a row (for hashing); ``features`` must be non-null.
    """
    n = rows.count()
    if n == 0:
        raise ValueError("no complete rows to fit the isolation forest on")
    m = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    keep = min(1.0, oversample * m / n + 64.0 / n)

    def draw(*salt):
        h = F.xxhash64(*[F.col(c) for c in key], *salt, F.lit(seed))
        return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)

    if keep * num_trees <= 1.0:
        # Each tree owns an equal share of the hashes, and so gets rows of its own.
        paired = (rows.select(*key, *features, draw().alias("u")).where(F.col("u") < F.lit(keep * num_trees))
                  .withColumn("tree", F.least(F.floor(F.col("u") / keep), F.lit(num_trees - 1)).cast("int")))
    else:
        paired = (rows.select(*key, *features,
                              F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree"))
                  .withColumn("u", draw(F.col("tree"))).where(F.col("u") < F.lit(keep)))
    ranked = paired.withColumn("r", F.row_number().over(
        Window.partitionBy("tree").orderBy("u", *key)))
    sample = ranked.where(F.col("r") <= m).select("tree", *features)
    trees = sample.groupBy("tree").applyInPandas(_build_trees(features, max_depth, seed),
                                                 TREE_SCHEMA)
    return trees, m


def _pack(tree_rows):
    """Tree node rows (pandas) -> dense arrays indexed [tree, node], and the number of steps
    from a root to the deepest leaf.

    ``next`` holds both children of a node. A leaf is followed by itself, so all rows can
    take the same number of steps; ``path`` is the length of a path that ends there.
    """
    import numpy as np
    t = tree_rows["tree"].to_numpy()
    nd = tree_rows["node"].to_numpy()
    shape = (int(t.max()) + 1, int(nd.max()) + 1)
    inner = tree_rows["feature"].to_numpy() >= 0
    feature, threshold, path = np.zeros(shape, dtype=np.int32), np.zeros(shape), np.zeros(shape)
    following = np.zeros((*shape, 2), dtype=np.int32)
    feature[t, nd] = np.where(inner, tree_rows["feature"], 0)
    threshold[t, nd] = tree_rows["threshold"].to_numpy()
    path[t, nd] = tree_rows["depth"].to_numpy() + average_path_length(tree_rows["size"].to_numpy())
    following[t, nd, 0] = np.where(inner, tree_rows["right"], nd)
    following[t, nd, 1] = np.where(inner, tree_rows["left"], nd)
    return {"feature": feature, "threshold": threshold, "path": path, "steps": int(tree_rows["depth"].max()),
            "next": following.reshape(shape[0], -1)}


def score_isolation_forest(rows: DataFrame, trees: DataFrame, m: int, features: list[str],
                           keep: list[str]) -> DataFrame:
    """Add ``decision`` (0.5 - s) and ``is_outlier`` to each row of ``rows``.

    The tree table is model parameters of bounded size; it is collected once
    and shipped to executors as a broadcast variable.
    """
    packed = _pack(trees.toPandas())
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(packed)
    norm = float(average_path_length([m])[0]) or 1.0

    def score(batches):
        import numpy as np
        model = shared.value
        n_trees = len(model["path"])
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            values, first = np.ascontiguousarray(X).ravel(), np.arange(len(X)) * X.shape[1]
            total = np.zeros(len(X))
            for feature, threshold, following, path in zip(*(model[k] for k in ("feature", "threshold", "next", "path"))):
                node = np.zeros(len(X), dtype=np.int64)
                for _ in range(model["steps"]):
                    left = values.take(first + feature.take(node)) < threshold.take(node)
                    node = following.take(2 * node + left)
                total += path.take(node)
            s = np.power(2.0, -(total / n_trees) / norm)
            out = pdf[keep].copy()
            out["decision"] = 0.5 - s
            out["is_outlier"] = out["decision"] < 0
            yield out

    schema = T.StructType([f for f in rows.select(*keep).schema.fields] + [
        T.StructField("decision", T.DoubleType()), T.StructField("is_outlier", T.BooleanType())])
    return rows.select(*keep, *[c for c in features if c not in keep]).mapInPandas(score, schema)


def flags_from_scores(scored: DataFrame, model_version: str,
                      decision_col: str = "decision",
                      deviation_col: str = "deviation_from_hist_avg") -> DataFrame:
    """Stockout or overflow flags with min-max severity over all scored rows.

    Severity is ``(max - decision) / (max - min + 1e-9)`` computed before the
    outlier filter; the two extremes are a one-row aggregate, broadcast.
    Deviation below zero means too few bikes (stockout); zero or above means
    too few docks (overflow).
    """
    bounds = scored.agg(F.max(decision_col).alias("hi"), F.min(decision_col).alias("lo"))
    d = F.col(decision_col)
    return (scored.crossJoin(F.broadcast(bounds)).where(d < 0)
            .select("station_id", "ts",
                    F.when(F.col(deviation_col) < 0, "stockout").otherwise("overflow")
                    .alias("risk_type"),
                    ((F.col("hi") - d) / (F.col("hi") - F.col("lo") + F.lit(1e-9)))
                    .alias("severity_score"),
                    F.lit(model_version).alias("model_version")))
