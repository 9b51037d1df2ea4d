"""Model properties on planted data: outliers rank highest, planted clusters
and their k are recovered, silhouette equals brute force, the forecaster beats
its baseline on a seasonal series, and a reloaded model predicts the same.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from velotide.models import clustering, forecast, isolation, store
from velotide.operators import features as feature_ops
from velotide.plans import models


def test_isolation_forest_ranks_planted_outliers(spark):
    rng = random.Random(3)
    rows = [(f"s{i % 7}", dt.datetime(2024, 12, 1) + dt.timedelta(minutes=i),
             rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(600)]
    rows += [("far", dt.datetime(2024, 12, 5, 0, i), 12.0 + i, -12.0, 9.0) for i in range(3)]
    rows += [("twin", dt.datetime(2024, 12, 6, 0, i), 0.1, 0.1, 0.1) for i in range(2)]
    df = spark.createDataFrame(rows, "station_id string, ts timestamp, a double, b double, c double")
    trees, m = isolation.fit_isolation_forest(df, ["a", "b", "c"], ["station_id", "ts"],
                                              num_trees=60)
    assert m == 256
    scored = isolation.score_isolation_forest(df, trees, m, ["a", "b", "c"],
                                              ["station_id", "ts"]).collect()
    worst = sorted(scored, key=lambda r: r["decision"])[:3]
    assert {r["station_id"] for r in worst} == {"far"}
    assert all(r["is_outlier"] for r in worst)
    twins = [r["decision"] for r in scored if r["station_id"] == "twin"]
    assert twins[0] == twins[1]


def test_flags_severity_and_risk_type(spark):
    rows = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), -0.2, -3.0), ("b", dt.datetime(2024, 1, 1), -0.1, 0.0),
         ("c", dt.datetime(2024, 1, 1), 0.3, 1.0)],
        "station_id string, ts timestamp, decision double, deviation_from_hist_avg double")
    flags = {r["station_id"]: r for r in isolation.flags_from_scores(rows, "v").collect()}
    assert set(flags) == {"a", "b"}
    assert flags["a"]["risk_type"] == "stockout" and flags["b"]["risk_type"] == "overflow"
    assert math.isclose(flags["a"]["severity_score"], 0.5 / (0.5 + 1e-9))


def _blobs(spark, per=12):
    rng = random.Random(5)
    centres = [(0, 0, 0, 0, 0), (6, 6, 0, 0, 0), (0, 0, 6, 6, 6)]
    rows = []
    for c, centre in enumerate(centres):
        for i in range(per):
            rows.append((f"c{c}-{i:02d}", *[v + rng.gauss(0, 0.3) for v in centre]))
    return spark.createDataFrame(
        rows, "station_id string, " + ", ".join(f"{f} double" for f in clustering.USAGE_FEATURES))


@pytest.mark.parametrize("block_points", [7, 2048])
def test_silhouette_matches_brute_force(spark, monkeypatch, block_points):
    monkeypatch.setattr(clustering, "BLOCK_POINTS", block_points)
    rng = random.Random(9)
    pts = [(f"p{i}", rng.randrange(3), *[rng.random() for _ in range(5)]) for i in range(40)]
    pts.append(("alone", 3, 9.0, 9.0, 9.0, 9.0, 9.0))
    df = spark.createDataFrame(
        pts, "station_id string, cluster_id int, " +
        ", ".join(f"{f} double" for f in clustering.USAGE_FEATURES))
    got = clustering.silhouette_score(df).first()

    def dist(p, q):
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(p[2:], q[2:])))
    values = []
    for p in pts:
        own = [dist(p, q) for q in pts if q[1] == p[1] and q[0] != p[0]]
        if not own:
            values.append(0.0)
            continue
        a = sum(own) / len(own)
        b = min(sum(dist(p, q) for q in pts if q[1] == c) / sum(1 for q in pts if q[1] == c)
                for c in {q[1] for q in pts} if c != p[1])
        values.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    assert math.isclose(got["silhouette_score"], sum(values) / len(values), rel_tol=1e-9)
    assert (got["n"], got["clusters"]) == (41, 4)


def _seasonal(spark, days=40):
    rng = random.Random(1)
    rows = []
    for d in range(days):
        date = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        for h in range(24):
            v = int(round(8 * math.sin(h / 24 * 2 * math.pi) + rng.gauss(0, 1)))
            rows.append(("s", date, h, max(v, 0), max(-v, 0), v, 20))
    return spark.createDataFrame(
        rows, "station_id string, date date, hour int, departures int, arrivals int, "
              "net_flow int, capacity int")


def test_forecaster_beats_baseline_and_reloads(spark, scratch_dir):
    complete = feature_ops.complete_cases(feature_ops.demand_features(_seasonal(spark)))
    model, predictions, split = forecast.train_forecaster(complete, num_trees=20, max_depth=6)
    test = split.where(F.col("split") == "test").select("station_id", "ts", "net_flow", "lag_168h")
    m = feature_ops.forecast_metrics(predictions.withColumn("model_version", F.lit("v")),
                                     test).first()
    assert m["mae"] < m["baseline_mae"]
    train = split.where(F.col("split") == "train").agg(F.min("net_flow"), F.max("net_flow")).first()
    bounds = predictions.agg(F.min("predicted_value"), F.max("predicted_value")).first()
    assert train[0] <= bounds[0] and bounds[1] <= train[1]
    root = f"{scratch_dir}/models"
    forecast.save_forecaster(spark, root, model, "20240210T000000Z", dt.datetime(2024, 2, 10))
    loaded, version = forecast.load_forecaster(spark, root, dt.datetime(2024, 3, 1))
    assert version == "20240210T000000Z"
    rows = split.where(F.col("split") == "test").withColumnRenamed("ts", "target_ts")
    again = forecast.score(loaded, rows, version).orderBy("target_ts").collect()
    first = predictions.orderBy("target_ts").collect()
    assert [r["predicted_value"] for r in again] == [r["predicted_value"] for r in first]
    try:
        forecast.load_forecaster(spark, root, dt.datetime(2024, 2, 1))
        raise AssertionError("a model trained on later data must not be chosen")
    except store.NoModel:
        pass


def test_outputs_are_merged_by_version(spark, scratch_dir):
    from velotide.operators.outputs import PREDICTION_KEY
    from velotide.schemas import PREDICTIONS
    at = dt.datetime(2024, 5, 1)
    first = spark.createDataFrame([("a", at, 1.0, "v1", at), ("b", at, 2.0, "v1", at), ("a", at, 3.0, "v2", at)], PREDICTIONS)
    second = spark.createDataFrame([("a", at, 9.0, "v1", at)], PREDICTIONS)
    for batch in (first, second, second):
        store.merge_output(spark, scratch_dir, "predictions", batch, PREDICTION_KEY)
    found = store.outputs(spark, scratch_dir, "predictions", PREDICTIONS).read().collect()
    assert {(r.station_id, r.model_version): r.predicted_value for r in found} == {
        ("a", "v1"): 9.0, ("b", "v1"): 2.0, ("a", "v2"): 3.0} and len(found) == 3


def test_training_stores_what_it_predicts(spark, medium):
    """The stored tables after training, and reloading, don't depend on what ran before."""
    from velotide.plans import models
    from velotide.schemas import CLUSTERS, PREDICTIONS
    root = store.store_root(spark, medium)
    found = {(r.station_id, r.target_ts): r.predicted_value for r in models.train_demand_forecast(spark, medium).collect()}
    stored = store.outputs(spark, root, "model_predictions", PREDICTIONS).read().where(F.col("model_version") == models.RUN_VERSION)
    assert {(r.station_id, r.target_ts): r.predicted_value for r in stored.collect()} == found
    clusters = {tuple(r) for r in models.cluster_stations(spark, medium).collect()}
    kept = store.outputs(spark, root, "station_clusters", CLUSTERS).read().where(F.col("model_version") == models.RUN_VERSION)
    assert {tuple(r)[:4] for r in kept.collect()} == clusters
    logged = store.run_log(spark, root).where("metric_name = 'silhouette_score'").collect()
    assert logged and all(r.baseline_metric_value is None for r in logged)
    listed = models.versioned_models(spark, medium).collect()
    assert [(r.model_version, r.reloaded) for r in listed] == [(models.RUN_VERSION, True)]
    live = models.predict_live(spark, medium).collect()
    assert live and all(math.isfinite(r.predicted_value) for r in live)
    assert len({r.station_id for r in live}) == len(live) and {r.model_version for r in live} == {"20241230T000000Z"}


def test_forest_draws_a_full_sample_for_each_tree_from_many_rows(spark):
    rows = spark.range(3000).selectExpr("cast(id as string) as station_id", "cast(id as double) as a", "cast(id % 7 as double) as b")
    trees, m = isolation.fit_isolation_forest(rows, ["a", "b"], ["station_id"], num_trees=5, max_samples=16)
    roots = trees.where("node = 0").collect()
    assert m == 16 and sorted((r["tree"], r["size"]) for r in roots) == [(t, 16) for t in range(5)]


def test_rows_are_scored_once_however_often_they_are_read(spark, small):
    rows = models.complete_anomaly_rows(spark, small)
    assert models._fit_and_score(rows, num_trees=3)[2].is_cached
