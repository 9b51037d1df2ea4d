"""Station archetypes: standardised usage features, k-means, silhouette, labels.

Points stay on the executors. The fits of all k and restarts move forward together:
one pass over the points gives every fit's cluster sums, and only these and the
centres pass through Spark's driver. The fits begin with centres fitted on a bounded
sample, so few passes are left.

The silhouette needs the distances between all points. Points are packed into blocks;
each block meets all others in turn, one pair of blocks in memory at a time, and adds
up its points' distances to every cluster, for several clusterings at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Executor-side functions of this module travel with their tasks by value, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USAGE_FEATURES = ["avg_trips_per_day", "weekday_weekend_ratio", "peak_hour",
                  "avg_trip_duration_min", "net_flow_variance"]
K_CANDIDATES = range(2, 8)
RESTARTS = 10
SAMPLE_POINTS = 2_000   # first centres are fitted on so many points
BLOCK_POINTS = 2_048    # points that meet others together

# Cluster names from the centre's weekday-weekend ratio and trips per day.
COMMUTER_RATIO = 1.3
LEISURE_RATIO = 0.8
LABEL_COMMUTER = "commuter hub"
LABEL_LEISURE = "leisure / weekend"
LABEL_BALANCED = "balanced / mixed"


class TooFewStations(ValueError):
    """Raised when there are too few complete stations to cluster."""


def complete_usage_rows(features: DataFrame) -> DataFrame:
    return features.na.drop(subset=USAGE_FEATURES)


def standardization_stats(rows: DataFrame, cols=USAGE_FEATURES) -> DataFrame:
    """One row with the population mean and deviation of each feature."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return rows.agg(*aggs)


def standardize(rows: DataFrame, stats: DataFrame, cols=USAGE_FEATURES,
                key: str = "station_id") -> DataFrame:
    """z = (x - mean) / population deviation; a constant feature gives 0."""
    joined = rows.crossJoin(F.broadcast(stats))
    out = [F.col(key)]
    for c in cols:
        sd = F.col(f"{c}__std")
        out.append(F.when(sd > 0, (F.col(c).cast("double") - F.col(f"{c}__mean")) / sd)
                   .otherwise(F.lit(0.0)).alias(c))
    return joined.select(*out)


def unstandardize(z: DataFrame, stats: DataFrame, cols=USAGE_FEATURES,
                  key: str = "station_id") -> DataFrame:
    """Map z values back to raw units with the stored means and deviations."""
    joined = z.crossJoin(F.broadcast(stats))
    return joined.select(F.col(key), *[
        (F.col(c) * F.col(f"{c}__std") + F.col(f"{c}__mean")).alias(c) for c in cols])


def label_expr(ratio, trips):
    return (F.when((ratio > COMMUTER_RATIO) & (trips > 0), F.lit(LABEL_COMMUTER))
            .when(ratio < LEISURE_RATIO, F.lit(LABEL_LEISURE))
            .otherwise(F.lit(LABEL_BALANCED)))


def label_clusters(raw: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per cluster: member count, raw-unit centre of the two label features,
    and the label. ``assignments`` holds (station_id, cluster_id)."""
    centres = raw.join(assignments.select("station_id", "cluster_id"), "station_id").groupBy(
        "cluster_id").agg(F.count(F.lit(1)).alias("members"),
                          F.avg("avg_trips_per_day").alias("avg_trips_per_day"),
                          F.avg("weekday_weekend_ratio").alias("weekday_weekend_ratio"))
    return centres.select("cluster_id", "members", "avg_trips_per_day", "weekday_weekend_ratio",
                          label_expr(F.col("weekday_weekend_ratio"),
                                     F.col("avg_trips_per_day")).alias("cluster_label"))


def silhouette_values(points: DataFrame, labels: list[str], cols=USAGE_FEATURES,
                      key: str = "station_id") -> DataFrame:
    """Each point's silhouette under each clustering: ``key`` and ``labels`` as columns.

    For a point, a is its mean distance to the other members of its cluster
    and b the least mean distance to another cluster; the value is
    (b - a) / max(a, b), and 0 for a point alone in its cluster or when
    a = b = 0.
    """
    *known, count = points.agg(*[F.sort_array(F.collect_set(c)) for c in labels], F.count("*")).first()
    starts = np.cumsum([0, *map(len, known)])  # each clustering has its own columns of sums
    width, blocks = len(cols), max(1, -(-count // BLOCK_POINTS))
    row = F.struct(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in cols]).alias("at"),
                   F.array(*[F.array_position(F.lit(ids), F.col(c)).cast("int") - 1 for c, ids in zip(labels, known)]).alias("of"))
    packed = points.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")).agg(F.collect_list(row).alias("rows"))

    def parts(block: str) -> list[Column]:
        return [F.col(f"{block}.rows.key").alias(f"{block}_keys"), F.flatten(f"{block}.rows.at").alias(f"{block}_at"),
                F.flatten(f"{block}.rows.of").alias(f"{block}_of")]

    pairs = (packed.alias("own").join(packed.withColumn("meets", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).alias("other"),
                                      F.col("own.block") == F.col("other.meets"))
             .select(F.col("own.block").alias("own_block"), *parts("own"), *parts("other")[1:])
             .repartition("own_block").sortWithinPartitions("own_block"))

    def read(row: pa.RecordBatch, block: str) -> tuple[np.ndarray, np.ndarray]:
        at, of = (row.column(f"{block}_{name}").flatten().to_numpy() for name in ("at", "of"))
        return at.reshape(-1, width), of.reshape(-1, len(labels)) + starts[:-1]

    def finish(keys, of, sums, sizes):
        columns = []
        for n, (start, end) in enumerate(zip(starts, starts[1:])):
            own, at = of[:, n] - start, np.arange(len(of))
            size, total = sizes[start:end], sums[:, start:end]
            alone = size[own] <= 1
            a = total[at, own] / np.maximum(size[own] - 1, 1)
            means = total / size
            means[at, own] = np.inf
            b = means.min(axis=1)
            most = np.maximum(a, b)
            columns.append(pa.array(np.where(alone | (most == 0), 0.0, (b - a) / np.where(most == 0, 1, most))))
        return pa.RecordBatch.from_arrays([keys, *columns], [key, *labels])

    def score(batches):
        block = None
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                if row.column("own_block")[0].as_py() != block:
                    if block is not None:
                        yield finish(keys, of, sums, sizes)
                    block, keys, (at, of) = row.column("own_block")[0].as_py(), row.column("own_keys").flatten(), read(row, "own")
                    sums, sizes = np.zeros((len(at), starts[-1])), np.zeros(starts[-1])
                others, groups = read(row, "other")
                distance = np.sqrt(sum((x[:, None] - y) ** 2 for x, y in zip(at.T, others.T)))
                member = np.zeros((len(others), starts[-1]))
                member[np.arange(len(others))[:, None], groups] = 1
                sums += distance @ member
                sizes += member.sum(axis=0)
        if block is not None:
            yield finish(keys, of, sums, sizes)

    return pairs.mapInArrow(score, f"{key} string, " + ", ".join(f"{c} double" for c in labels))


def silhouette_score(points: DataFrame, cols=USAGE_FEATURES, label: str = "cluster_id",
                     key: str = "station_id") -> DataFrame:
    """One row: mean silhouette over all points, point count, cluster count."""
    points = points.select(key, label, *cols).persist()
    clusters = points.select(label).distinct().count()
    if clusters < 2:
        raise ValueError("silhouette needs at least two clusters")
    return silhouette_values(points, [label], cols, key).agg(
        F.avg(label).alias("silhouette_score"), F.count(F.lit(1)).alias("n")).withColumn(
        "clusters", F.lit(clusters).cast("int"))


def _first_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres spread over a sample (k-means++), then fitted to it."""
    rng = np.random.default_rng(seed)
    centres = sample[[rng.integers(len(sample))]]
    while len(centres) < k:
        nearest = _distances(sample, centres).min(axis=1)
        chance = nearest / nearest.sum() if nearest.any() else None
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=chance)]])
    for _ in range(100):
        own = _distances(sample, centres).argmin(axis=1)
        moved = np.array([sample[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all centres (columns)."""
    return sum((x[:, None] - y) ** 2 for x, y in zip(points.T, centres.T))


def _cluster_sums(points: DataFrame, cols, fits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the clusters of all ``fits``, one after another: the number of points, the sums
    of their coordinates and of their squared distances, from one pass over the points."""
    starts, centres = np.cumsum([0, *map(len, fits)]), np.vstack(fits)
    names = ["points", "spread", *[f"sum_{i}" for i in range(len(cols))]]

    def add_up(batches):
        total = np.zeros((len(centres), len(names)))
        for batch in batches:
            at = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            distance = _distances(at, centres)
            for start, end in zip(starts, starts[1:]):
                own = start + distance[:, start:end].argmin(axis=1)
                terms = np.column_stack([np.ones(len(at)), distance[np.arange(len(at)), own], at])
                np.add.at(total, own, terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["cluster", *names])

    rows = (points.select(*[F.col(c).cast("double") for c in cols])
            .mapInArrow(add_up, "cluster long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names]).orderBy("cluster").collect())
    found = np.array([tuple(r)[1:] for r in rows])
    return found[:, 0], found[:, 2:], found[:, 1]


def fit_centres(points: DataFrame, cols, ks, restarts: int, seed: int, max_iter: int = 300,
                tol: float = 1e-4) -> dict[int, np.ndarray]:
    """For each k, the centres with the least sum of squares among ``restarts`` k-means
    fits over all points."""
    sample = np.array([tuple(r) for r in points.orderBy(F.xxhash64("station_id"), "station_id").limit(SAMPLE_POINTS)
                       .select(*[F.col(c).cast("double") for c in cols]).collect()])
    fits = {(k, r): _first_centres(sample, k, seed + r) for k in ks for r in range(restarts)}
    small_move = tol * sample.var(axis=0).mean()
    best, moving = {}, dict(fits)
    for step in range(max_iter):
        counts, sums, spread = _cluster_sums(points, cols, list(moving.values()))
        at, left = 0, {}
        for (k, restart), centres in moving.items():
            own = slice(at, at + k)
            at += k
            moved = np.where(counts[own, None] > 0, sums[own] / np.maximum(counts[own, None], 1), centres)
            if ((moved - centres) ** 2).sum() > small_move and step < max_iter - 1:
                left[k, restart] = moved
                continue
            found = (spread[own].sum(), restart, centres)
            best[k] = min(best.get(k, found), found, key=lambda f: f[:2])
        moving = left
        if not moving:
            break
    return {k: centres for k, (_, _, centres) in best.items()}


def nearest_centre(centres: np.ndarray, cols) -> Column:
    """The number of the nearest centre, the first of equally near ones."""
    distances = F.array(*[sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre)), F.lit(0.0)) for centre in centres])
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def cluster_stations(z: DataFrame, raw: DataFrame, ks=K_CANDIDATES, restarts: int = RESTARTS,
                     seed: int = 0, max_iter: int = 300) -> dict:
    """Choose k by silhouette and return the assignments and cluster labels.

    For each k, ``restarts`` k-means fits keep the lowest within-cluster sum
    of squares; the k with the greatest silhouette wins, the smaller on ties.
    Cluster ids are renumbered 0..k-1 by each cluster's least member
    station_id, and labels come from the raw-unit centres.

    Returns ``{"k", "silhouette", "assignments", "labels"}``; the assignments
    DataFrame has (station_id, cluster_id, cluster_label).
    """
    points = z.select("station_id", *USAGE_FEATURES).checkpoint()  # the fits read it again and again
    stations = points.count()
    if stations <= max(ks):
        raise TooFewStations(f"{stations} complete stations; at least {max(ks) + 1} needed")
    centres = fit_centres(points, USAGE_FEATURES, list(ks), restarts, seed, max_iter)
    names = {f"k{k}": k for k in ks}
    labelled = points.select("*", *[nearest_centre(centres[k], USAGE_FEATURES).alias(n) for n, k in names.items()]).persist()
    means = silhouette_values(labelled, list(names)).agg(*[F.avg(n).alias(n) for n in names]).first()
    best = max(names, key=lambda n: (means[n], -names[n]))
    chosen = labelled.select("station_id", F.col(best).alias("raw"))
    # At most k rows: the renumbering window over them is tiny.
    order = chosen.groupBy("raw").agg(F.min("station_id").alias("first_member")).select(
        "raw", (F.row_number().over(Window.orderBy("first_member")) - 1).alias("cluster_id"))
    assignments = chosen.join(F.broadcast(order), "raw").select(
        "station_id", F.col("cluster_id").cast("int").alias("cluster_id")).checkpoint()
    labels = label_clusters(raw, assignments).persist()
    out = assignments.join(F.broadcast(labels.select("cluster_id", "cluster_label")),
                           "cluster_id").select("station_id", "cluster_id", "cluster_label")
    return {"k": names[best], "silhouette": means[best], "assignments": out, "labels": labels}
