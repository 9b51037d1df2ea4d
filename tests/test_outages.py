"""Outages, lead times and exchanges against walks over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from velotide.operators import flows, outages
from velotide.schemas import FLAGS, HOURLY_DEMAND, SNAPSHOTS, TRIPS

START = dt.datetime(2021, 5, 3)


def _snapshots(seed=1, stations=6, size=60):
    rng = random.Random(seed)
    rows = []
    for station in range(stations):
        minutes = rng.sample(range(0, 4000), size)
        rows += [(f"s{station}", START + dt.timedelta(minutes=m, seconds=rng.choice([0, 0, 20])), rng.choice([0, 0, 4]),
                  rng.choice([0, 7]), True, True) for m in minutes]
    rng.shuffle(rows)
    return rows


def _series(rows):
    series = {}
    for row in sorted(rows):
        series.setdefault(row[0], []).append(row)
    return series


def test_episodes_equal_a_walk_over_snapshots(spark):
    rows, expected = _snapshots(), set()
    for station, series in _series(rows).items():
        for kind, column in (("stockout", 2), ("overflow", 3)):
            run = []
            for row in [*series, None]:
                if row is not None and row[column] == 0:
                    run.append(row[1])
                elif run:
                    end = row and row[1]
                    expected.add((station, kind, run[0], end, len(run), end and (end - run[0]).total_seconds() / 60))
                    run = []
    found = [tuple(r) for r in outages.outage_episodes(spark.createDataFrame(rows, SNAPSHOTS)).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert any(row[3] is None for row in found)


def test_lead_time_is_to_the_next_outage(spark):
    rows, rng = _snapshots(), random.Random(8)
    flags = [(r[0], r[1] + dt.timedelta(minutes=rng.choice([0, 0, -1, 30])), rng.choice(["stockout", "overflow"]), 0.5, f"v{i % 2}")
             for i, r in enumerate(rows[:80])]
    flags += [("s0", START + dt.timedelta(days=99), "stockout", 0.1, "v0"), ("nowhere", START, "overflow", 0.2, "v0")]
    expected = set()
    for station, at, kind, severity, version in flags:
        column = 2 if kind == "stockout" else 3
        outage = min((r[1] for r in rows if r[0] == station and r[1] >= at and r[column] == 0), default=None)
        expected.add((station, at, kind, version, severity, outage, outage and (outage - at).total_seconds() / 60))
    found = outages.flag_lead_time(spark.createDataFrame(flags, FLAGS), spark.createDataFrame(rows, SNAPSHOTS))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(flags)


def test_lost_rides_equal_a_walk_over_minutes(spark):
    rows = [("s", START + dt.timedelta(minutes=m), bikes, 1, True, True)
            for m, bikes in ((0, 3), (90, 0), (100, 0), (150, 2), (7 * 1440 + 30, 0), (21 * 1440, 5))]
    days = [START.date() + dt.timedelta(days=d) for d in range(0, 20)]
    demand = [("s", day, 1, 8, 0, 8) for day in days[:8]] + [("other", day, 5, 1, 0, 1) for day in days]
    state = {}
    for row, following in zip(rows, rows[1:]):
        for minute in range(int((row[1] - START).total_seconds() // 60), int((following[1] - START).total_seconds() // 60)):
            state[minute] = row[2] == 0
    rides, hours = {(r[1], r[2]): r[3] for r in demand if r[0] == "s"}, {}
    for hour in range(22 * 24):
        minutes = [state.get(60 * hour + m) for m in range(60)]
        at = START + dt.timedelta(hours=hour)
        if at.date() in days:
            hours[at.date(), at.hour] = minutes
    expected = {}
    for (day, hour), minutes in hours.items():
        if any(minutes):
            usual = [rides.get((d, h), 0) for (d, h), m in hours.items()
                     if h == hour and d.weekday() == day.weekday() and None not in m and not any(m)]
            mean = sum(usual) / len(usual) if usual else None
            expected["s", day, hour] = (sum(map(bool, minutes)), mean, mean and mean * sum(map(bool, minutes)) / 60)
    found = {tuple(r[:3]): tuple(r[3:]) for r in outages.lost_rides(
        spark.createDataFrame(rows, SNAPSHOTS), spark.createDataFrame(demand, HOURLY_DEMAND)).collect()}
    assert set(found) == set(expected) and len(found) > 200
    for key, values in found.items():
        assert [v and round(v, 6) for v in values] == [v and round(v, 6) for v in expected[key]], key
    assert {v[1] for v in found.values()} >= {None, 0.0, 8.0}


def test_exchange_counts_both_directions(spark):
    rng = random.Random(4)
    codes = ["a", "A", "a ", "1.10", "1.1", None]
    trips = [(str(i), None, START, START, rng.choice(codes), rng.choice(codes[:3] + [None]), None) for i in range(200)]
    pairs = [(t[4], t[5]) for t in trips if t[4] is not None and t[5] is not None]
    expected = {(a, b): (pairs.count((a, b)), pairs.count((b, a)), pairs.count((a, b)) - pairs.count((b, a))) for a, b in pairs}
    found = flows.station_exchange(spark.createDataFrame(trips, TRIPS)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
