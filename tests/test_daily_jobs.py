"""Laws of the daily model jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from velotide.models.clustering import USAGE_FEATURES
from velotide.plans import models
from velotide.plans.common import table


def test_daily_anomaly_scoring_laws(spark, medium):
    out = models.daily_anomaly_scoring(spark, medium).persist()
    stored = table(spark, medium, "risk_flags")
    assert out.join(stored, list(stored.columns), "left_anti").where(
        F.col("model_version") != models.RUN_VERSION).count() == 0
    assert stored.join(out, list(stored.columns), "left_anti").count() == 0
    new = out.where(F.col("model_version") == models.RUN_VERSION)
    scored = models.complete_anomaly_rows(spark, medium).select(
        "station_id", "ts", "deviation_from_hist_avg")
    joined = new.join(scored, ["station_id", "ts"], "left")
    assert joined.where(F.col("deviation_from_hist_avg").isNull()).count() == 0
    wrong = joined.where(
        ((F.col("deviation_from_hist_avg") < 0) & (F.col("risk_type") != "stockout"))
        | ((F.col("deviation_from_hist_avg") >= 0) & (F.col("risk_type") != "overflow"))
        | (F.col("severity_score") < 0) | (F.col("severity_score") > 1))
    assert wrong.count() == 0
