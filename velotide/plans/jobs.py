"""Batch jobs that persist their results to a warehouse folder.

Inputs are the stored tables under ``base_dir``; outputs are tables under
``out_dir`` that runs add to or merge into, so a rerun yields the same tables.

Tables keyed by model version (forecasts, flags, clusters) and hourly demand
(by date) are merged with ``velotide.sources.store.merge_into``, which
rewrites only the partitions a batch touches.

``run_trip_backfill`` writes in the order that keeps the ledger honest:
placeholder stations, then new trips, then the refreshed hourly demand, and
the ledger rows last, so a failed run leaves its months missing and the next
run loads them again. It stops before writing demand when a station code is
held by several stations, since that would count the code's trips twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from velotide.operators import ledger, stations as station_ops
from velotide.operators.demand import hourly_station_demand
from velotide.operators.trips import trip_station_codes, trips_from_records
from velotide.plans.common import stations, table, valid_records
from velotide.plans.ingest import historical_backfill_trips
from velotide.schemas import HOURLY_DEMAND, LOADED_MONTHS, STATIONS
from velotide.session import shared_dir
from velotide.sources import archives
from velotide.sources.store import append_missing, merge_into, read_if_exists, read_or_empty


class StationCodeConflict(RuntimeError):
    """Raised when a station code is held by more than one station."""


def run_trip_backfill(spark: SparkSession, base_dir: str, out_dir: str,
                      as_of=ledger.DEFAULT_AS_OF,
                      lookback: int = ledger.DEFAULT_LOOKBACK) -> dict:
    """Load every missing month's valid archives; returns the tables' paths.

    Every table only gains rows it doesn't hold yet. The ledger is this job's
    own, begun with the stored one, and is written last: a rerun finds no month
    missing and changes nothing, and a run that was stopped is taken up again.
    """
    out = out_dir.rstrip("/")
    ledger_path = f"{out}/loaded_months"
    loaded = read_if_exists(spark, ledger_path, LOADED_MONTHS)
    loaded = table(spark, base_dir, "loaded_months") if loaded is None else loaded
    members = table(spark, base_dir, "archive_members")
    invalid = archives.invalid_archives(members)
    written = {"quarantine": append_missing(spark, f"{out}/quarantined_archives", invalid, ["archive"],
                                            invalid.schema)}
    months = ledger.loadable_months(
        ledger.missing_months(spark, table(spark, base_dir, "archive_keys"), loaded, as_of,
                              lookback), members).persist()
    records = valid_records(spark, base_dir)
    placed = read_or_empty(spark, f"{out}/legacy_stations", STATIONS)
    known = stations(spark, base_dir).unionByName(placed)
    placeholders = station_ops.register_legacy_stations(known, trip_station_codes(records), as_of)
    written["stations"] = append_missing(spark, f"{out}/legacy_stations", placeholders, ["station_id"], STATIONS)
    all_stations = stations(spark, base_dir).unionByName(read_or_empty(spark, written["stations"], STATIONS))
    new_trips = historical_backfill_trips(records, months, loaded)
    written["trips"] = append_missing(spark, f"{out}/trips", new_trips, ["ride_id"], new_trips.schema)
    duplicates = (all_stations.where(F.col("short_name").isNotNull()).groupBy("short_name")
                  .count().where(F.col("count") > 1).limit(1).collect())
    if duplicates:
        raise StationCodeConflict(
            f"station code {duplicates[0]['short_name']!r} is held by several stations")
    span = ledger.refresh_range(months).first()
    written["demand"] = f"{out}/hourly_station_demand"
    if span["start"] is not None:
        demand = hourly_station_demand(trips_from_records(records), all_stations,
                                       span["start"], span["end"])
        # Upsert by date partition: refreshed hours overwrite, stored hours
        # outside the range (or now idle) are kept.
        merge_into(spark, written["demand"], demand, ["station_id", "date", "hour"], ["date"],
                   shared_dir(spark), HOURLY_DEMAND)
    written["ledger"] = append_missing(
        spark, ledger_path, ledger.record_loaded_months(loaded, months, records, as_of), ["yyyymm"], LOADED_MONTHS)
    months.unpersist()
    return written


def run_daily_training(spark: SparkSession, base_dir: str, out_dir: str, as_of=None) -> dict:
    """Gate, fit and score the three models under one version, and merge the
    run's forecasts, flags, clusters and metrics into the partitioned tables
    under ``out_dir`` (only the run's partitions are rewritten).

    Returns the number of partitions rewritten per table.
    """
    from velotide.operators.outputs import CLUSTER_KEY, FLAG_KEY, PREDICTION_KEY, RUN_KEY
    from velotide.plans import models
    from velotide.schemas import CLUSTERS, FLAGS, MODEL_RUNS, PREDICTIONS
    as_of = as_of or models.RUN_AS_OF
    staging = shared_dir(spark)
    out = out_dir.rstrip("/")
    run = models.training_run(spark, base_dir, as_of)
    written = {"model_runs": merge_into(spark, f"{out}/model_runs", run["runs"], RUN_KEY,
                                        ["model_name"], staging, MODEL_RUNS)}
    batch = run["predictions"].select("station_id", "target_ts", "predicted_value", "model_version",
                               F.lit(as_of).cast("timestamp").alias("generated_at"))
    written["model_predictions"] = merge_into(spark, f"{out}/model_predictions", batch,
                                              PREDICTION_KEY, ["model_version"], staging,
                                              PREDICTIONS)
    written["anomaly_flags"] = merge_into(spark, f"{out}/anomaly_flags",
                                          run["flags"],
                                          FLAG_KEY, ["model_version"], staging, FLAGS)
    written["station_clusters"] = merge_into(spark, f"{out}/station_clusters",
                                             run["clusters"],
                                             CLUSTER_KEY, ["model_version"], staging, CLUSTERS)
    return written
