"""The trip backfill job writes what its plans compute, ledger included."""

from __future__ import annotations

import pytest

from velotide.plans import ingest, jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_trip_backfill_writes_plan_results(spark, medium, scratch_dir):
    written = jobs.run_trip_backfill(spark, medium, scratch_dir)
    trips = spark.read.parquet(written["trips"])
    assert _rows(trips) == _rows(ingest.historical_trip_backfill(spark, medium))
    ledger = spark.read.parquet(written["ledger"])
    assert _rows(ledger) == _rows(ingest.record_loaded_months(spark, medium))
    # Demand resolves codes against stored stations plus the new placeholders.
    from velotide.operators.demand import hourly_station_demand
    from velotide.plans.common import stations, trips
    span = spark.read.parquet(written["ledger"]).join(
        spark.read.parquet(medium + "/loaded_months.parquet"), "yyyymm", "left_anti")
    assert span.count() > 0
    placeholders = spark.read.parquet(written["stations"])
    want = hourly_station_demand(trips(spark, medium),
                                 stations(spark, medium).unionByName(placeholders),
                                 "2024-02-01", "2025-01-01")
    from velotide.schemas import HOURLY_DEMAND
    from velotide.sources.store import read_or_empty
    assert _rows(read_or_empty(spark, written["demand"], HOURLY_DEMAND)) == _rows(want)
    stored_only = _rows(ingest.refresh_hourly_demand(spark, medium))
    assert set(stored_only) <= set(_rows(want))


def _tables(spark, written):
    return {name: _rows(spark.read.parquet(path)) for name, path in written.items()}


def test_trip_backfill_rerun_changes_nothing(spark, small, scratch_dir):
    first = _tables(spark, jobs.run_trip_backfill(spark, small, scratch_dir))
    assert first["trips"] and first["ledger"] and first["demand"]
    assert _tables(spark, jobs.run_trip_backfill(spark, small, scratch_dir)) == first


def test_stopped_trip_backfill_is_taken_up_again(spark, small, scratch_dir, monkeypatch):
    whole = _tables(spark, jobs.run_trip_backfill(spark, small, scratch_dir + "/whole"))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.ledger, "record_loaded_months", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.run_trip_backfill(spark, small, scratch_dir + "/stopped")
    assert _tables(spark, jobs.run_trip_backfill(spark, small, scratch_dir + "/stopped")) == whole


def test_daily_training_merges_only_its_partitions(spark, medium, scratch_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    first = jobs.run_daily_training(spark, medium, scratch_dir)
    assert first["model_predictions"] == 1 and first["station_clusters"] == 1
    preds = spark.read.parquet(scratch_dir + "/model_predictions")
    assert preds.select("model_version").distinct().count() == 1
    n = preds.count()
    again = jobs.run_daily_training(spark, medium, scratch_dir)
    assert again["model_predictions"] == 1
    assert spark.read.parquet(scratch_dir + "/model_predictions").count() == n
    runs = spark.read.parquet(scratch_dir + "/model_runs")
    names = {r["metric_name"] for r in runs.collect()}
    assert names == {"mae", "rmse", "silhouette_score"}
    assert runs.where(F.col("metric_name") == "silhouette_score").first()[
        "baseline_metric_value"] is None
    assert runs.where(F.col("run_ts") == dt.datetime(2025, 1, 1)).count() == 3
