"""Keyed merges of model outputs into their stored tables.

Each merge is an upsert on the table's natural key: a batch row replaces the
stored row with its key, other rows (older versions included) are kept, and a
batch listing a row twice acts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from velotide.operators.merge import upsert

PREDICTION_KEY = ["station_id", "target_ts", "model_version"]
FLAG_KEY = ["station_id", "ts", "risk_type", "model_version"]
CLUSTER_KEY = ["station_id", "model_version"]
RUN_KEY = ["model_name", "run_ts", "metric_name"]


def upsert_predictions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Forecasts keyed by station, target hour and model version."""
    return upsert(stored, batch, PREDICTION_KEY)


def upsert_anomaly_flags(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Risk flags keyed by station, time, risk type and model version."""
    return upsert(stored, batch, FLAG_KEY)


def upsert_clusters(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Cluster assignments keyed by station and model version (history kept)."""
    return upsert(stored, batch, CLUSTER_KEY)


def log_model_runs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Long-form run metrics keyed by model, run time and metric."""
    return upsert(stored, batch, RUN_KEY)
