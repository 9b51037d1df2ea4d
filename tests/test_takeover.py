"""Placeholders handed over to live stations, also when stopped. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from velotide.plans.takeover import Takeover
from velotide.schemas import CLUSTERS, HOURLY_DEMAND, STATIONS
from velotide.sources.swap import SwapTable

DAY, AT = dt.date(2023, 4, 5), dt.datetime(2023, 4, 5)


def _job(spark, out):
    codes = [("legacy:A", "A"), ("one", "A"), ("legacy:B", "B"), ("two", "B"), ("three", "B"), ("legacy:C", "C"), ("four", None)]
    stations = spark.createDataFrame([(s, c, s, None, None, None, AT, AT) for s, c in codes], STATIONS)
    demand = spark.createDataFrame([(s, day, hour, n, 0, n) for s, day, hour, n in [
        ("legacy:A", DAY, 1, 1), ("legacy:A", DAY, 2, 2), ("one", DAY, 2, 20), ("legacy:B", DAY, 1, 3), ("legacy:C", DAY, 1, 4),
        ("legacy:A", dt.date(2023, 6, 1), 1, 5), ("four", dt.date(2023, 7, 1), 1, 6)]], HOURLY_DEMAND)
    clusters = spark.createDataFrame([(s, n, "x", v, AT) for s, n, v in [
        ("legacy:A", 1, "v1"), ("one", 2, "v1"), ("legacy:A", 3, "v2"), ("legacy:B", 4, "v2")]], CLUSTERS)
    return Takeover(spark, out).begin(stations, demand, clusters)


def _tables(job, spark):
    return ({(r.station_id, r.date.month, r.hour): r.departures for r in job.demand.hourly.read().collect()},
            {(r.station_id, r.model_version): r.cluster_id for r in job.clusters.read().collect()},
            {r.station_id for r in job.stations.read().collect()},
            {(r.station_id, r.day_of_week): r.net_flow_sum for r in job.demand.seasonal().where("hour = 1").collect()},
            [tuple(r) for r in spark.read.parquet(job.conflicts).collect()])


def test_rows_are_handed_over_once_also_after_a_stop(spark, scratch_dir, monkeypatch):
    expected = (
        {("one", 4, 1): 1, ("one", 4, 2): 20, ("legacy:B", 4, 1): 3, ("legacy:C", 4, 1): 4, ("one", 6, 1): 5, ("four", 7, 1): 6},
        {("one", "v1"): 2, ("one", "v2"): 3, ("legacy:B", "v2"): 4},
        {"one", "legacy:B", "two", "three", "legacy:C", "four"},
        {("one", 2): 1, ("legacy:B", 2): 3, ("legacy:C", 2): 4, ("one", 3): 5, ("four", 5): 6}, [("B", ["three", "two"])])
    whole = _job(spark, scratch_dir + "/whole")
    for _ in range(2):
        whole.run()
        assert _tables(whole, spark) == expected
    steps = SwapTable.replace
    for stop_at in range(4):  # demand, its sums, clusters, stations
        job, done = _job(spark, f"{scratch_dir}/stopped-{stop_at}"), []

        def replace(self, *args):
            if len(done) == stop_at:
                raise KeyboardInterrupt
            done.append(steps(self, *args))

        with monkeypatch.context() as stopped:
            stopped.setattr(SwapTable, "replace", replace)
            with pytest.raises(KeyboardInterrupt):
                job.run()
        _job(spark, f"{scratch_dir}/stopped-{stop_at}").run()
        assert _tables(job, spark) == expected
