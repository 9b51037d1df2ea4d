"""Truck moves and relief in outages against walks over all pairs of made-up stations."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from velotide.operators import nearby
from velotide.operators.nearby import nearest_stations, outage_relief, truck_moves
from velotide.plans import network

STATIONS = "station_id string, short_name string, name string, lat double, lon double, capacity int"
STATUS = "station_id string, ts timestamp, num_bikes_available int, num_docks_available int, is_renting boolean, is_returning boolean"
NOW = dt.datetime(2022, 4, 1)


def _metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(half)))


def _stations(rng, size, spread):
    """Some stand at the same place, one far away, some nowhere or without docks."""
    places = [(48 + rng.uniform(0, spread), 11 + rng.uniform(0, spread)) for _ in range(size)]
    places[1] = places[0]
    rows = [(f"s{i}", None, f"n{i}", *places[i], rng.choice([10, 15, 21])) for i in range(size)]
    return rows + [("far", None, "far", -40.0, 170.0, 12), ("nowhere", None, "x", None, None, 12),
                   ("closed", None, "y", 48.0, 11.0, 0), ("unknown", None, "z", 48.0, 11.0, None)]


def _one_by_one(stations, status):
    give, take, place = {}, {}, {}
    for i, _, _, lat, lon, capacity in stations:
        bikes, docks = next(((r[2], r[3]) for r in status if r[0] == i), (None, None))
        if lat is None or not capacity or bikes is None:
            continue
        place[i], spare = (lat, lon), bikes - capacity // 2
        if spare > 0:
            give[i] = spare
        elif min(-spare, docks or 0) > 0:
            take[i] = min(-spare, docks)
    moves = set()
    for metres, a, b in sorted((_metres(place[a], place[b]), a, b) for a in give for b in take):
        bikes = min(give[a], take[b])
        if bikes:
            moves.add((a, b, bikes, metres))
            give[a] -= bikes
            take[b] -= bikes
    return moves


@pytest.mark.parametrize("seed,spread", [(1, 0.01), (2, 0.2)])
def test_truck_moves_equal_settling_one_by_one(spark, seed, spread):
    rng = random.Random(seed)
    stations = _stations(rng, 40, spread)
    status = [(s[0], NOW, rng.randrange(22), rng.choice([0, 3, 15, None]), True, True) for s in stations]
    found = truck_moves(spark.createDataFrame(status, STATUS), spark.createDataFrame(stations, STATIONS)).collect()
    assert len(found) == len(set(map(tuple, found))) and {tuple(r) for r in found} == _one_by_one(stations, status)


def test_truck_moves_without_stations(spark):
    assert truck_moves(spark.createDataFrame([], STATUS), spark.createDataFrame([], STATIONS)).collect() == []


def test_truck_moves_of_the_stored_tables(spark, small):
    moves = network.truck_moves(spark, small).collect()
    assert moves and not {r.from_station_id for r in moves} & {r.to_station_id for r in moves}


def test_relief_equals_a_walk_over_all_stations(spark):
    rng = random.Random(4)
    stations = _stations(rng, 12, 0.1)
    status = [(s[0], NOW + dt.timedelta(minutes=10 * k), rng.choice([0, 0, 0, 2]), rng.choice([0, 0, 3, None]), rng.random() < 0.7, True)
              for s in stations for k in rng.sample(range(1, 30), 6)]
    outages = [(s[0], kind, NOW + dt.timedelta(minutes=10 * k), 1.5) for s in stations for kind in ("stockout", "overflow") for k in (0, 9, 30)]
    found = outage_relief(spark.createDataFrame(outages, "station_id string, risk_type string, started_at timestamp, minutes double"),
                          spark.createDataFrame(status, STATUS), spark.createDataFrame(stations, STATIONS))
    place = {s[0]: (s[3], s[4]) for s in stations if s[3] is not None}
    expected = set()
    for station, kind, at, minutes in outages:
        if station in place:
            could = []
            for other in place.keys() - {station}:
                seen = max((r for r in status if r[0] == other and r[1] <= at), key=lambda r: r[1], default=None)
                if seen and (seen[2] and seen[4] if kind == "stockout" else seen[3] and seen[5]):
                    could.append((_metres(place[station], place[other]), other))
            metres, other = min(could, default=(None, None))
            expected.add((station, kind, at, minutes, other, metres))
    assert {tuple(r) for r in found.collect()} == expected


def test_relief_asks_a_few_stations_however_dense_they_stand(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(nearby, "nearest_stations", lambda *a: asked.append(found := nearest_stations(*a)) or found)
    rng = random.Random(5)
    stations = [(f"s{i}", None, "n", 48 + rng.uniform(0, 0.005), 11 + rng.uniform(0, 0.005), 10) for i in range(300)]
    status = [(s[0], NOW, i % 2, 3, True, True) for i, s in enumerate(stations)]
    outages = [(s[0], "stockout", NOW, 1.5) for s in stations[::2]]
    found = outage_relief(spark.createDataFrame(outages, "station_id string, risk_type string, started_at timestamp, minutes double"),
                          spark.createDataFrame(status, STATUS), spark.createDataFrame(stations, STATIONS))
    assert found.where("relief_station_id is not null").count() == 150
    assert sum(a.count() for a in asked) < 20 * 150


@pytest.mark.parametrize("spread,count", [(0.001, 3), (0.2, 8), (80.0, 20), (0.2, 500)])
def test_nearest_stations_equal_sorting_them_all(spark, spread, count):
    """Among them are many at one place and two on the other side of the Earth."""
    rng = random.Random(6)
    places = [(f"s{i}", rng.uniform(0, spread), 179.9 + rng.uniform(0, spread / 10)) for i in range(60)]
    places += [(f"t{i}", 0.0, 179.9) for i in range(10)] + [("far", -0.1, -0.1), ("further", 3.0, 0.5)]
    table = spark.createDataFrame(places, "station_id string, lat double, lon double")
    found = {}
    for lat, lon, relief, metres in nearest_stations(table.select("lat", "lon").distinct(), table, count).collect():
        found.setdefault((lat, lon), []).append((metres, relief))
    expected = {p[1:]: sorted((_metres(p[1:], q[1:]), q[0]) for q in places)[:count] for p in places}
    assert {spot: sorted(near) for spot, near in found.items()} == expected
