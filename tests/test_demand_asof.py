"""Hourly demand edge cases and nearest-snapshot lookups against brute force."""

from __future__ import annotations

import datetime as dt
import random

from velotide.operators import asof, demand
from velotide.schemas import STATIONS

T0 = dt.datetime(2024, 1, 1)


def _stations(spark):
    return spark.createDataFrame(
        [("sa", "A", "Alpha", 1.0, 1.0, 10, T0, T0), ("sb", "B", "Beta", 1.0, 1.0, 10, T0, T0),
         ("sb2", "B", "Beta two", 1.0, 1.0, 10, T0, T0)], STATIONS)


def _trips(spark, rows):
    return spark.createDataFrame(
        rows, "ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
              "start_station_id string, end_station_id string, member_casual string")


def test_hourly_demand_endpoints_count_separately(spark):
    trips = _trips(spark, [
        ("1", None, T0.replace(hour=8), T0.replace(hour=9, minute=5), "A", "B", None),
        ("2", None, T0.replace(hour=8, minute=30), T0.replace(hour=8, minute=30), "A", None, None),
        ("3", None, dt.datetime(2024, 1, 31, 23, 50), dt.datetime(2024, 2, 1, 0, 10), "A", "A", None),
        ("4", None, T0.replace(hour=10), T0.replace(hour=9), "Z", "A", None),
    ])
    out = {(r["station_id"], r["date"].day, r["hour"]): (r["departures"], r["arrivals"], r["net_flow"])
           for r in demand.hourly_station_demand(trips, _stations(spark), T0,
                                                 dt.datetime(2024, 2, 1)).collect()}
    assert out == {("sa", 1, 8): (2, 0, 2), ("sb", 1, 9): (0, 1, -1), ("sb2", 1, 9): (0, 1, -1),
                   ("sa", 31, 23): (1, 0, 1), ("sa", 1, 9): (0, 1, -1)}


def _brute_nearest(snaps, probes, tol):
    out = {}
    for p in probes:
        for sid, ts, bikes in snaps:
            gap = abs((ts - p).total_seconds())
            if gap <= tol * 60:
                best = out.get((p, sid))
                if best is None or (gap, ts) < (best[0], best[1]):
                    out[(p, sid)] = (gap, ts, bikes)
    return {k: (v[1], v[2]) for k, v in out.items()}


def test_nearest_snapshot_matches_brute_force(spark):
    rng = random.Random(7)
    snaps = [(f"s{rng.randrange(4)}", T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600)),
              rng.randrange(30)) for _ in range(300)]
    snaps = list({(s, t): (s, t, b) for s, t, b in snaps}.values())
    # Exact 20-minute gaps on both sides of a probe: the earlier snapshot wins.
    snaps += [("edge", T0 + dt.timedelta(hours=2, minutes=-20), 1),
              ("edge", T0 + dt.timedelta(hours=2, minutes=20), 2)]
    df = spark.createDataFrame(snaps, "station_id string, ts timestamp, num_bikes_available int")
    probes = asof.hourly_probes(spark, T0, T0 + dt.timedelta(hours=6))
    got = {(r["probe_ts"], r["station_id"]): (r["ts"], r["num_bikes_available"])
           for r in asof.nearest_snapshot(df, probes, 20).collect()}
    want = _brute_nearest(snaps, [T0 + dt.timedelta(hours=h) for h in range(7)], 20)
    assert got == want
    assert got[(T0 + dt.timedelta(hours=2), "edge")][1] == 1


def test_flow_proxy_and_live_features_fallback(spark):
    snaps = spark.createDataFrame(
        [("s", dt.datetime(2024, 3, 6, 14, 0), 12), ("s", dt.datetime(2024, 3, 6, 14, 30), 5)],
        "station_id string, ts timestamp, num_bikes_available int").selectExpr(
        "station_id", "ts", "num_bikes_available", "0 num_docks_available",
        "true is_renting", "true is_returning")
    dem = spark.createDataFrame(
        [("s", dt.date(2024, 2, 21), 15, 10, 0, 10), ("s", dt.date(2024, 2, 28), 15, 20, 0, 20)],
        "station_id string, date date, hour int, departures int, arrivals int, net_flow int")
    stations = spark.createDataFrame([("s", "c", "S", 1.0, 1.0, 20, T0, T0)], STATIONS)
    row = asof.live_features(spark, stations, snaps, dem, dt.datetime(2024, 3, 6, 14, 30)).first()
    assert row["target_ts"] == dt.datetime(2024, 3, 6, 15, 0)
    assert (row["hour"], row["day_of_week"], row["is_weekend"]) == (15, 2, 0)
    assert row["hist_avg_hour_dow"] == 15.0 and row["lag_1h"] == 7.0
    assert row["lag_24h"] == 15.0 and row["lag_168h"] == 15.0


def test_hot_code_counts_match_brute_force(spark):
    # One hub code carries a third of all endpoints (made-up trips).
    rng = random.Random(11)
    codes = ["A", "B", None, "Z"]
    rows = []
    for i in range(3000):
        start = T0 + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60))
        end = start + dt.timedelta(minutes=rng.randrange(-5, 90))
        s_code = "A" if i % 3 == 0 else rng.choice(codes)
        rows.append((f"r{i}", None, start, end, s_code, rng.choice(codes), None))
    trips = _trips(spark, rows)
    got = {(r["station_id"], r["date"], r["hour"]): (r["departures"], r["arrivals"])
           for r in demand.hourly_station_demand(trips, _stations(spark), T0,
                                                 T0 + dt.timedelta(days=2)).collect()}
    want = {}
    owners = {"A": ["sa"], "B": ["sb", "sb2"]}
    for _, _, start, end, s_code, e_code, _ in rows:
        for code, ts, side in ((s_code, start, 0), (e_code, end, 1)):
            if code in owners and T0 <= ts < T0 + dt.timedelta(days=2):
                for sid in owners[code]:
                    key = (sid, ts.date(), ts.hour)
                    dep, arr = want.get(key, (0, 0))
                    want[key] = (dep + (side == 0), arr + (side == 1))
    assert got == want
