"""Jobs fail loudly instead of producing partial results."""

from __future__ import annotations

import datetime as dt

import pytest

from velotide.models import clustering, forecast
from velotide.operators import features as feature_ops
from velotide.operators.quality import NotReady
from velotide.plans import models


def test_training_stops_when_upstream_is_stale(spark, small):
    with pytest.raises(NotReady):
        models.training_run(spark, small, dt.datetime(2030, 1, 1))


def test_too_few_complete_rows(spark):
    rows = spark.createDataFrame([("s", 1, None)], "station_id string, hour int, lag_1h int")
    with pytest.raises(feature_ops.TooFewRows):
        feature_ops.complete_cases(rows, ["hour", "lag_1h"], min_rows=1)
    assert feature_ops.complete_cases(rows, ["hour"], min_rows=1).count() == 1


def test_silhouette_needs_two_clusters(spark):
    pts = spark.createDataFrame(
        [(f"p{i}", 0, float(i), 0.0, 0.0, 0.0, 0.0) for i in range(5)],
        "station_id string, cluster_id int, " +
        ", ".join(f"{f} double" for f in clustering.USAGE_FEATURES))
    with pytest.raises(ValueError):
        clustering.silhouette_score(pts).collect()


def test_clustering_needs_enough_stations(spark):
    raw = spark.createDataFrame(
        [(f"s{i}", float(i), 1.0, 8.0, 12.0, 2.0) for i in range(5)],
        "station_id string, " + ", ".join(f"{f} double" for f in clustering.USAGE_FEATURES))
    z = clustering.standardize(raw, clustering.standardization_stats(raw))
    with pytest.raises(clustering.TooFewStations):
        clustering.cluster_stations(z, raw, restarts=1)


def test_empty_split_side_fails(spark):
    rows = spark.createDataFrame(
        [("s", dt.datetime(2024, 1, 1), 1, 0, 0, 20, 0.0, 1, 1, 1, 1)],
        "station_id string, ts timestamp, hour int, day_of_week int, is_weekend int, "
        "capacity int, hist_avg_hour_dow double, lag_1h int, lag_24h int, lag_168h int, "
        "net_flow int")
    with pytest.raises(forecast.EmptySplit):
        forecast.train_forecaster(rows, num_trees=2)
