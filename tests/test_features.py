"""Window features and the chronological split on small built series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velotide.operators import features as ops


OPENED = dt.date(2024, 5, 1)  # a Wednesday


def _counted(spark, days=10, station="harbour"):
    """A series without gaps whose net flow is each hour's place in it, from 0.
    Made up for the tests."""
    return spark.range(24 * days).select(
        F.lit(station).alias("station_id"), F.date_add(F.lit(OPENED), (F.col("id") / 24).cast("int")).alias("date"),
        (F.col("id") % 24).cast("int").alias("hour"), F.col("id").cast("int").alias("departures"),
        F.lit(0).alias("arrivals"), F.col("id").cast("int").alias("net_flow"), F.lit(31).alias("capacity"))


def test_row_lags_on_a_series_without_gaps(spark):
    out = ops.demand_features(_counted(spark)).orderBy("ts").collect()
    lags = [(out[i]["lag_1h"], out[i]["lag_24h"], out[i]["lag_168h"]) for i in (0, 1, 24, 170)]
    assert lags == [(None, None, None), (0, None, None), (23, 0, None), (169, 146, 2)]
    assert out[0]["hist_avg_hour_dow"] is None
    assert (out[0]["day_of_week"], out[0]["is_weekend"], out[72]["is_weekend"]) == (2, 0, 1)


def test_prior_mean_uses_only_earlier_same_slot_rows(spark):
    rows = ops.expanding_prior_mean(_counted(spark, days=22)).where(
        (F.hour("ts") == 5) & (F.weekday("ts") == 2)).orderBy("ts").collect()
    assert [(r["prior_rows"], r["prior_mean"]) for r in rows] == [(0, None), (1, 5.0), (2, 89.0), (3, 173.0)]


def test_lags_skip_idle_hours(spark):
    demand = _counted(spark, days=2).where(F.col("hour") != 3)
    out = ops.demand_lags(demand).orderBy("ts").collect()
    at4 = [r for r in out if r["ts"].hour == 4 and r["ts"].day == 1][0]
    assert at4["lag_1h"] == 2


def test_split_cutoff_and_ties(spark):
    rows = ops.demand_features(_counted(spark))
    split = ops.chronological_split(rows, 0.2).collect()
    assert {r["cutoff"] for r in split} == {dt.datetime(2024, 5, 9)}
    assert sum(r["split"] == "train" for r in split) == 192
    assert sum(r["split"] == "test" for r in split) == 48
    two = rows.unionByName(ops.demand_features(_counted(spark, station="B")))
    cut = ops.chronological_split(two, 0.2)
    at_cut = cut.where(F.col("ts") == F.col("cutoff")).select("split").distinct().collect()
    assert [r["split"] for r in at_cut] == ["test"]


def test_anomaly_features_with_zero_capacity(spark):
    snaps = spark.createDataFrame(
        [("s", dt.datetime(2024, 12, 2, 8, 0), 5, 5, 0),
         ("s", dt.datetime(2024, 12, 2, 8, 10), 7, 3, 0),
         ("s", dt.datetime(2024, 12, 9, 8, 5), 9, 1, 0)],
        "station_id string, ts timestamp, num_bikes_available int, num_docks_available int, "
        "capacity int")
    out = ops.anomaly_features(snaps).orderBy("ts").collect()
    assert all(r["occupancy_ratio"] is None for r in out)
    assert [r["rate_of_change"] for r in out] == [None, 2, 2]
    assert [r["hist_avg_hour_dow"] for r in out] == [None, 5.0, 6.0]
    assert out[2]["deviation_from_hist_avg"] == 3.0


def test_future_rows_do_not_change_earlier_features(spark):
    base = _counted(spark, days=9)
    changed = base.withColumn("net_flow", F.when(F.col("date") >= dt.date(2024, 5, 8),
                                                 F.col("net_flow") * 7 - 3)
                              .otherwise(F.col("net_flow")))
    cut = dt.datetime(2024, 5, 8)

    def early(df):
        return sorted(tuple(r) for r in ops.demand_features(df).where(F.col("ts") < cut).collect())
    assert early(base) == early(changed)
