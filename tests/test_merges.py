"""Keyed merges are idempotent; first write wins on insert, last on upsert."""

from __future__ import annotations

import datetime as dt
import json

from velotide.operators import merge, stations as station_ops
from velotide.schemas import POLLS, STATIONS

T0 = dt.datetime(2024, 1, 1, 12, 0)


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    batch = spark.createDataFrame([("a", None, "z"), ("c", 3, "q"), ("c", 3, "q")],
                                  "k string, v int, w string")
    once = merge.upsert(target, batch, ["k"])
    twice = merge.upsert(once, batch, ["k"])
    want = {("a", None, "z"), ("b", 2, "y"), ("c", 3, "q")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_insert_first_write_wins(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9, 0), ("b", 7, 2), ("b", 5, 1)],
                                  "k string, v int, o int")
    added = merge.new_rows(target, batch, ["k"], ["o"]).select("k", "v")
    assert [tuple(r) for r in added.collect()] == [("b", 5)]
    merged = merge.insert_new(target, batch.select("k", "v"), ["k"])
    again = merge.insert_new(merged, batch.select("k", "v"), ["k"])
    assert merged.count() == again.count() == 2


def test_station_upsert_keeps_first_seen_and_stores_nulls(spark):
    # The stations and the information poll are made up for the test.
    kept, moved = ("ferry", "F9", "Ferry landing", 51.5, 4.25, 31, T0, T0), ("lock", "L2", "Old lock", 51.0, 4.0, 8, T0, T0)
    listed = [{"station_id": "lock", "name": "New lock", "lat": 51.25}, {"station_id": 404, "name": "Tower", "capacity": 6}]
    fetched = T0 + dt.timedelta(hours=7)
    polls = spark.createDataFrame([("only", fetched, json.dumps({"data": {"stations": listed}}))], POLLS)
    once = station_ops.upsert_stations(spark.createDataFrame([kept, moved], STATIONS), polls)
    expected = {kept, ("lock", None, "New lock", 51.25, None, None, T0, fetched),
                ("404", None, "Tower", None, None, 6, fetched, fetched)}
    for table in (once, station_ops.upsert_stations(once, polls)):
        assert {tuple(r) for r in table.collect()} == expected and table.count() == 3


def test_legacy_registration_and_conflicts(spark):
    stored = spark.createDataFrame(
        [("1", "A.1", "Alpha", 1.0, 1.0, 5, T0, T0), ("2", None, "Beta", 1.0, 1.0, 5, T0, T0)],
        STATIONS)
    codes = spark.createDataFrame([("A.1", "Alpha"), ("Z.9", "Zed")], "code string, name string")
    legacy = station_ops.register_legacy_stations(stored, codes, T0)
    assert [(r["station_id"], r["capacity"]) for r in legacy.collect()] == [("legacy:Z.9", None)]
    after = stored.unionByName(legacy)
    assert station_ops.register_legacy_stations(after, codes, T0).count() == 0
    live = spark.createDataFrame([("3", "Z.9", "Zed live", 1.0, 1.0, 5, T0, T0)], STATIONS)
    trips = spark.createDataFrame(
        [("r1", "Z.9", "Q.0"), ("r2", "A.1", None)],
        "ride_id string, start_station_id string, end_station_id string").selectExpr(
        "ride_id", "cast(null as string) rideable_type", "timestamp'2024-01-01' started_at",
        "timestamp'2024-01-01 00:10' ended_at", "start_station_id", "end_station_id",
        "cast(null as string) member_casual")
    got = {(r["kind"], r["code"]): (list(r["stations"]), r["endpoints"])
           for r in station_ops.station_code_conflicts(after.unionByName(live), trips).collect()}
    assert got == {("duplicate_code", "Z.9"): (["3", "legacy:Z.9"], 1),
                   ("unregistered_code", "Q.0"): ([], 1)}
