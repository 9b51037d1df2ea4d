"""The status stream equals its batch form, and a restart or replay adds nothing.

The landed polls here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from velotide.operators.demand_tables import DemandTables
from velotide.operators.merge import new_rows
from velotide.schemas import POLLS, SNAPSHOTS, STATIONS
from velotide.sources import feeds
from velotide.streaming.ingest import (StationBoard, StationStore, rejected_polls, run_live_status_ingest,
                                       run_station_board)

T0 = dt.datetime(2024, 12, 30, 12, 0)


def _poll(pid, minutes, stations):
    return (pid, T0 + dt.timedelta(minutes=minutes), json.dumps({"data": {"stations": stations}}))


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, POLLS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_status_stream_matches_batch_and_replays_are_noops(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    stored = spark.createDataFrame(
        [("1", T0 - dt.timedelta(hours=1), 3, 7, True, True)], SNAPSHOTS)
    stations = spark.createDataFrame([("1", "a.1", "One", 1.0, 1.0, 10, T0, T0)], STATIONS)
    first = [
        _poll("p1", 0, [{"station_id": "1", "num_bikes_available": 4, "num_docks_available": 6,
                         "last_reported": int((T0 - dt.datetime(1970, 1, 1)).total_seconds())}]),
        _poll("p2", 12, [{"station_id": "1", "num_bikes_available": -1}]),
    ]
    _land(spark, landing, "status_polls_a.parquet", first)
    _land(spark, landing, "info_polls_a.parquet", [
        ("i1", T0, json.dumps({"data": {"stations": [{"station_id": "2", "name": "Two"}]}}))])
    out1 = run_live_status_ingest(spark, landing, stations, stored, state)
    assert out1.count() == 2
    # A second landing repeats p1 and adds a later poll with one new key.
    second = first[:1] + [_poll("p3", 24, [
        {"station_id": "1", "num_bikes_available": 5, "num_docks_available": 5},
        {"station_id": "2", "num_bikes_available": 1, "num_docks_available": 1}])]
    _land(spark, landing, "status_polls_b.parquet", second)
    out2 = run_live_status_ingest(spark, landing, stations, stored, state)
    out3 = run_live_status_ingest(spark, landing, stations, stored, state)
    everything = spark.createDataFrame(first + second, POLLS)
    batch = stored.unionByName(new_rows(stored, feeds.accepted_snapshots(everything),
                                        ["station_id", "ts"], ["fetched_at", "poll_id", "pos"])
                               .select(*stored.columns))
    key = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in out2.collect()) == key
    assert sorted(tuple(r) for r in out3.collect()) == key
    assert len(key) == 4
    from velotide.operators.reports import latest_status
    from velotide.streaming.ingest import LatestStatusStore
    kept = sorted(tuple(r) for r in LatestStatusStore(spark, state).current().collect())
    assert kept == sorted(tuple(r) for r in latest_status(batch).collect())
    assert {r.station_id for r in StationStore(spark, state).current().collect()} == {"1", "2"}
    rejected = rejected_polls(spark, state, "status").read().collect()
    assert [tuple(r) for r in rejected] == [("status", "p2", T0 + dt.timedelta(minutes=12), "negative")]


def test_live_forecast_stream_equals_scoring_at_batch_time(spark, scratch_dir):
    from pyspark.sql import functions as F

    from velotide.models import forecast, store
    from velotide.operators import features as feature_ops
    from velotide.operators.asof import live_features
    from velotide.streaming.ingest import run_live_demand_forecast
    from tests.test_models import _seasonal

    demand = _seasonal(spark, days=20).drop("capacity")
    rows = feature_ops.complete_cases(feature_ops.demand_features(
        demand.withColumn("capacity", F.lit(20))))
    model, _, _ = forecast.train_forecaster(rows, num_trees=5, max_depth=4)
    root = os.path.join(scratch_dir, "models")
    landing = os.path.join(scratch_dir, "landing")
    stations = spark.createDataFrame(
        [("s", "s.1", "S", 1.0, 1.0, 20, T0, T0), ("t", "t.1", "T", 1.0, 1.0, None, T0, T0)],
        STATIONS)
    stored = spark.createDataFrame([("s", T0 - dt.timedelta(minutes=50), 9, 11, True, True)],
                                   SNAPSHOTS)
    # Four polls in files of their own, two of them for the same hour.
    minutes = [5, 17, 70, 7 * 1440 + 5]
    for i, late in enumerate(minutes):
        _land(spark, landing, f"status_polls_{i}.parquet", [_poll(f"p{i}", late, [
            {"station_id": "s", "num_bikes_available": 6 + i, "num_docks_available": 14}])])
    tables = DemandTables(spark, os.path.join(scratch_dir, "demand")).begin(demand)
    args = (spark, landing, stations, stored, tables, root)
    with pytest.raises(StreamingQueryException, match="no saved"):
        run_live_demand_forecast(*args, os.path.join(scratch_dir, "state0"))
    forecast.save_forecaster(spark, root, model, "20241201T000000Z", dt.datetime(2024, 12, 1))
    found = run_live_demand_forecast(*args, os.path.join(scratch_dir, "state1"), max_files_per_trigger=1)
    snaps, expected = stored, {}
    for i, late in enumerate(minutes):
        as_of = T0 + dt.timedelta(minutes=late)
        snaps = snaps.unionByName(spark.createDataFrame([("s", as_of, 6 + i, 14, False, False)], SNAPSHOTS))
        row = forecast.score(model, live_features(spark, stations, snaps, demand, as_of), "20241201T000000Z").first()
        expected[row["target_ts"]] = (row["predicted_value"], as_of)
    assert len(expected) == 3
    assert {r["target_ts"]: (r["predicted_value"], r["generated_at"]) for r in found.collect()} == expected
    assert {(r["station_id"], r["model_version"]) for r in found.collect()} == {("s", "20241201T000000Z")}


def test_seasonal_means_equal_those_of_the_hours_before(spark, scratch_dir):
    from tests.test_models import _seasonal
    demand = _seasonal(spark, days=70).drop("capacity")
    tables = DemandTables(spark, os.path.join(scratch_dir, "demand")).begin(demand)
    first, last = demand.agg(F.min("date"), F.max("date")).first()
    for day in (last, last - dt.timedelta(days=31), first + dt.timedelta(days=8), first):
        target = dt.datetime.combine(day, dt.time(8))
        slot = demand.where((F.weekday("date") == target.weekday()) & (F.col("hour") == 8) & (F.col("date") < F.lit(day)))
        expected = {r[0]: r[1] for r in slot.groupBy("station_id").agg(F.avg("net_flow")).collect()}
        assert {r.station_id: r.hist for r in tables.slot_mean(target).collect()} == expected


def _board_polls():
    told = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())

    def station(name, bikes, late):
        return {"station_id": name, "num_bikes_available": bikes, "num_docks_available": 1, "last_reported": told + late}

    return [("status_polls_1", _poll("b", 2, [station("x", "7", 60), station("x", 8, 60), station("y", 1, -9999)])),
            ("collector_polls_1", _poll("a", 1, [station("x", 6.0, 60), station("z", 2, 0)])),
            ("status_polls_2", _poll("c", 3, [station("x", 5, 30), station("y", 9, 0)])),
            ("status_polls_3", _poll("b", 2, [station("x", "7", 60), station("x", 8, 60), station("y", 1, -9999)])),
            ("collector_polls_2", _poll("d", 4, [station("x", 4, 999), station("z", "none", 999)]))]


@pytest.mark.parametrize("backwards", [False, True])
def test_board_does_not_depend_on_the_order_of_polls(spark, scratch_dir, backwards):
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    stored = spark.createDataFrame([("y", T0, 3, 3, True, True), ("w", T0, 4, 4, True, False), ("w", T0 - dt.timedelta(days=1), 9, 9, True, True)],
                                   SNAPSHOTS)
    for name, poll in _board_polls()[::-1 if backwards else 1]:
        _land(spark, landing, f"{name}.parquet", [poll])
        found = run_station_board(spark, landing, stored, state)  # each run is one more batch
    assert {r.station_id: (r.ts, r.num_bikes_available) for r in found.collect()} == {
        "w": (T0, 4), "x": (T0 + dt.timedelta(seconds=60), 6), "y": (T0, 3), "z": (T0, 2)}
    assert [r.poll_id for r in rejected_polls(spark, state, "board").read().collect()] == ["d"]


def test_state_stays_bounded_and_a_retried_batch_changes_nothing(spark, scratch_dir):
    board = StationBoard(spark, scratch_dir)
    board.seed(spark.createDataFrame([("x", T0, 0, 0, True, True)], SNAPSHOTS))
    for batch in range(5):
        polls = spark.createDataFrame([_poll(f"p{batch}", batch + 1, [{"station_id": "x", "num_bikes_available": batch + 1}])], POLLS)
        for _ in range(2):
            board.merge_batch(polls, batch)
            assert [r.num_bikes_available for r in board.current().collect()] == [batch + 1]
    folders = [f for f, _, files in os.walk(os.path.join(scratch_dir, "board")) if any(n.endswith(".parquet") for n in files)]
    assert len(folders) == 2


def test_continuous_ingest_orders_stations_before_snapshots(spark, scratch_dir):
    from velotide.streaming.ingest import SnapshotStore, start_live_status_ingest
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    stored = spark.createDataFrame([("1", T0 - dt.timedelta(hours=1), 3, 7, True, True)],
                                   SNAPSHOTS)
    stations = spark.createDataFrame([("1", "a.1", "One", 1.0, 1.0, 10, T0, T0)], STATIONS)
    _land(spark, landing, "info_polls_a.parquet", [
        ("i1", T0, json.dumps({"data": {"stations": [{"station_id": "2", "name": "Two"}]}}))])
    _land(spark, landing, "status_polls_a.parquet", [
        _poll("p1", 0, [{"station_id": "2", "num_bikes_available": 1, "num_docks_available": 2}])])
    query = start_live_status_ingest(spark, landing, stations, stored, state, "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    snaps = SnapshotStore(spark, state, stored).current()
    assert snaps.count() == 2
    assert {r.station_id for r in StationStore(spark, state).current().collect()} == {"1", "2"}


def test_reports_read_the_maintained_latest_table(spark, medium, scratch_dir):
    from velotide.operators import reports
    from velotide.plans.common import table
    from velotide.streaming.ingest import LatestStatusStore
    snaps = table(spark, medium, "status_history")
    store = LatestStatusStore(spark, os.path.join(scratch_dir, "state"))
    store.seed(snaps)
    args = (table(spark, medium, "station_registry"), snaps, table(spark, medium, "risk_flags"),
            table(spark, medium, "station_groups"))
    plain = sorted(tuple(r) for r in reports.network_overview(*args).collect())
    kept = sorted(tuple(r) for r in reports.network_overview(*args, latest=store.current())
                  .collect())
    assert plain == kept
