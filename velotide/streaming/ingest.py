"""Structured Streaming jobs over landed feed polls.

Landed polls are Parquet files of ``(poll_id, fetched_at, payload)`` rows in a
landing folder; each stream reads the files of one feed with a declared schema
(a path glob on the feed's name picks its files or folders). Every micro-batch is
merged with ``foreachBatch`` into tables under a state folder:

- ``stations``: the station dimension.
- ``snapshots``: the new snapshots, by day, beside the stored history, which is read
  in place and never copied. A batch adds only keys not stored yet.
- ``latest_status`` and ``board``: one current row per station.
- ``predictions``: forecasts, by day of the target hour.
- ``rejected_polls``: polls that were refused, by month, with the reason.

All are ``SwapTable``s. A batch's number is its version: a batch that is retried
reads what earlier batches left and writes the same again. A table keeps two
versions of each partition, so state doesn't grow with the number of batches.

Stream checkpoints live under ``<state>/checkpoints`` so a restart resumes after the
last committed batch. Deduplication happens in the merges, not with a watermark,
because a station may report a very old time that a watermark would drop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from velotide.operators import stations as station_ops
from velotide.operators.demand_tables import DemandTables
from velotide.operators.merge import insert_new, new_rows, upsert
from velotide.operators.reports import latest_status
from velotide.schemas import POLLS, PREDICTIONS, SNAPSHOTS, STATIONS
from velotide.sources import feeds
from velotide.sources.swap import SwapTable

SNAPSHOT_KEY = ["station_id", "ts"]
SNAPSHOT_COLUMNS = SNAPSHOTS.fieldNames()
PREDICTION_KEY = ["station_id", "target_ts", "model_version"]
REJECTED = StructType([StructField("feed", StringType()), StructField("poll_id", StringType()),
                       StructField("fetched_at", TimestampType()), StructField("reason", StringType())])
# Where a current row came from, null for stored ones.
ORIGIN = ["fetched_at", "poll_id", "pos"]
BOARD = StructType([*SNAPSHOTS.fields, StructField("fetched_at", TimestampType()), StructField("poll_id", StringType()),
                    StructField("pos", IntegerType())])


def _version(batch_id: int) -> int:
    """Version 1 is what a table began with."""
    return batch_id + 2


def poll_stream(spark: SparkSession, landing_dir: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed poll rows of one feed, or of several as ``{one,other}``: every
    Parquet file or folder in the landing folder whose name starts with the feed's name."""
    reader = spark.readStream.schema(POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{feed}*")


class StationStore:
    """The station dimension."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = SwapTable(spark, f"{state_dir}/stations", STATIONS)

    def seed(self, stations: DataFrame) -> None:
        if not self.table.version():
            self.table.replace(stations, 1)

    def current(self) -> DataFrame:
        return self.table.read()

    def merge_batch(self, polls: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        self.table.replace(station_ops.upsert_stations(self.table.read(before=version), polls), version)


class SnapshotStore:
    """The stored snapshot history plus a table of new snapshots by day.

    First write wins per (station_id, ts). A batch's anti join reads only stored keys
    inside the batch's own time range (two literal bounds from a one-row aggregate), so
    the history scan is pruned to the row groups that can hold a duplicate.
    """

    def __init__(self, spark: SparkSession, state_dir: str, stored: DataFrame):
        self.stored = stored.select(*SNAPSHOT_COLUMNS)
        self.added = SwapTable(spark, f"{state_dir}/snapshots", SNAPSHOTS, F.date_format("ts", "yyyyMMdd"))

    def current(self) -> DataFrame:
        return self.stored.unionByName(self.added.read())

    def append_batch(self, polls: DataFrame, latest: "LatestStatusStore | None" = None,
                     batch_id: int = 0) -> DataFrame:
        """Add accepted polls' new keys (and fold them into ``latest``); returns the
        poll verdicts."""
        version = _version(batch_id)
        batch = feeds.accepted_snapshots(polls).persist()
        span = batch.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span["lo"] is not None:
            lo, hi = (F.lit(span[end]).cast("timestamp") for end in ("lo", "hi"))
            known = self.stored.where((F.col("ts") >= lo) & (F.col("ts") <= hi))
            fresh = new_rows(known, batch, SNAPSHOT_KEY, ["fetched_at", "poll_id", "pos"]).select(*SNAPSHOT_COLUMNS)
            days = self.added.parts(batch)
            self.added.replace(insert_new(self.added.read(days, version), fresh, SNAPSHOT_KEY), version)
            if latest is not None:
                latest.merge_batch(self.added.read(days), batch_id)
        batch.unpersist()
        return feeds.validate_feed(polls)


class LatestStatusStore:
    """Each station's newest snapshot, kept current from every batch's new rows, so that
    current-status reports never scan the history again."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = SwapTable(spark, f"{state_dir}/latest_status", SNAPSHOTS)

    def seed(self, snapshots: DataFrame) -> None:
        if not self.table.version():
            self.table.replace(latest_status(snapshots), 1)

    def current(self) -> DataFrame:
        return self.table.read()

    def merge_batch(self, fresh: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        self.table.replace(latest_status(self.table.read(before=version).unionByName(fresh)), version)


class StationBoard:
    """One current row per station from the polls of several collectors.

    The greatest report time wins. Of snapshots with the same time the stored one wins,
    then that of the earliest poll, then the first listed, so neither late nor repeated
    polls nor their order change the board.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = SwapTable(spark, f"{state_dir}/board", BOARD)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        values = [c for c in BOARD.fieldNames() if c != "station_id"]
        order = F.struct((-F.unix_micros("ts")).alias("age"), *ORIGIN)  # nulls come first
        return rows.groupBy("station_id").agg(F.min_by(F.struct(*values), order).alias("row")).select("station_id", "row.*")

    def seed(self, snapshots: DataFrame) -> None:
        if not self.table.version():
            stored = snapshots.select(*SNAPSHOT_COLUMNS, *[F.lit(None).cast(BOARD[c].dataType).alias(c) for c in ORIGIN])
            self.table.replace(self._newest(stored), 1)

    def current(self) -> DataFrame:
        return self.table.read().select(*SNAPSHOT_COLUMNS)

    def merge_batch(self, polls: DataFrame, batch_id: int) -> None:
        version = _version(batch_id)
        fresh = feeds.accepted_snapshots(polls).select(*BOARD.fieldNames())
        self.table.replace(self._newest(self.table.read(before=version).unionByName(fresh)), version)


class PredictionStore:
    """Forecasts by key; a later batch overwrites an earlier one's."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = SwapTable(spark, f"{state_dir}/predictions", PREDICTIONS, F.date_format("target_ts", "yyyyMMdd"))

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        version, rows = _version(batch_id), rows.select(*PREDICTIONS.fieldNames()).persist()
        days = self.table.parts(rows)
        self.table.replace(upsert(self.table.read(days, version), rows, PREDICTION_KEY), version)
        rows.unpersist()

    def current(self) -> DataFrame:
        return self.table.read()


def rejected_polls(spark: SparkSession, state_dir: str, stream: str) -> SwapTable:
    """The polls that a stream refused, with the reason."""
    return SwapTable(spark, f"{state_dir}/rejected_polls/{stream}", REJECTED, F.date_format("fetched_at", "yyyyMM"))


def record_rejected(verdicts: DataFrame, state_dir: str, feed: str, batch_id: int) -> None:
    """Add a batch's rejected polls to those of earlier batches."""
    table, version = rejected_polls(verdicts.sparkSession, state_dir, feed), _version(batch_id)
    rejected = verdicts.where(~F.col("accepted")).select(F.lit(feed).alias("feed"), "poll_id", "fetched_at", "reason")
    months = table.parts(rejected)
    if months:
        table.replace(insert_new(table.read(months, version), rejected, ["poll_id"]), version)


def _run(frame: DataFrame, handler, checkpoint: str, available_now: bool):
    """Start a stream; wait for it if it only takes what has landed."""
    writer = frame.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="12 minutes")).start()
    if available_now:
        query.awaitTermination()
    return query


def run_station_board(spark: SparkSession, landing_dir: str, stored_snapshots: DataFrame, state_dir: str,
                      feed_names: tuple[str, ...] = ("status_polls", "collector_polls"), available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current row per station from all collectors' polls; returns the board."""
    board = StationBoard(spark, state_dir)
    board.seed(stored_snapshots)

    def batch(polls: DataFrame, batch_id: int) -> None:
        polls = polls.persist()
        board.merge_batch(polls, batch_id)
        record_rejected(feeds.validate_feed(polls), state_dir, "board", batch_id)
        polls.unpersist()

    _run(poll_stream(spark, landing_dir, "{" + ",".join(feed_names) + "}", max_files_per_trigger), batch,
         f"{state_dir}/checkpoints/board", available_now)
    return board.current()


def run_live_status_ingest(spark: SparkSession, landing_dir: str, stored_stations: DataFrame,
                           stored_snapshots: DataFrame, state_dir: str,
                           available_now: bool = True) -> DataFrame:
    """Ingest landed information and status polls; returns the snapshot table.

    Stations are upserted before snapshots: the information stream is drained
    first, then the status stream. Rejected polls are recorded with their
    reason under ``<state>/rejected_polls`` and write no snapshots. Each
    station's newest snapshot is kept current under ``<state>/latest_status``.
    """
    stations = StationStore(spark, state_dir)
    snapshots = SnapshotStore(spark, state_dir, stored_snapshots)
    latest = LatestStatusStore(spark, state_dir)
    stations.seed(stored_stations)
    latest.seed(stored_snapshots)

    def info_batch(df: DataFrame, batch_id: int) -> None:
        stations.merge_batch(df, batch_id)
        record_rejected(feeds.validate_info_polls(df), state_dir, "info", batch_id)

    def status_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        verdicts = snapshots.append_batch(df, latest, batch_id)
        record_rejected(verdicts, state_dir, "status", batch_id)
        df.unpersist()

    for feed, handler in (("info_polls", info_batch), ("status_polls", status_batch)):
        _run(poll_stream(spark, landing_dir, feed), handler, f"{state_dir}/checkpoints/{feed}", available_now)
    return snapshots.current()


def run_live_demand_forecast(spark: SparkSession, landing_dir: str, stations: DataFrame,
                             stored_snapshots: DataFrame, demand: DemandTables, model_root: str,
                             state_dir: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecast every station's next hour after each accepted status batch.

    Each batch first appends its accepted snapshots, then builds live features
    at the batch's greatest accepted ``fetched_at`` and scores them with the
    newest forecaster trained on data up to that time; a later batch for the
    same target hour overwrites the prediction. Seasonal means come from the maintained
    demand tables and cover all hours before the target. Returns the predictions table.
    """
    from velotide.models import forecast
    from velotide.operators.asof import live_features, next_hour

    snapshots = SnapshotStore(spark, state_dir, stored_snapshots)
    predictions = PredictionStore(spark, state_dir)

    def status_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        verdicts = snapshots.append_batch(df, batch_id=batch_id)
        as_of = verdicts.where("accepted").agg(F.max("fetched_at").alias("t")).first()["t"]
        df.unpersist()
        if as_of is None:
            return
        as_of = as_of.replace(tzinfo=None) if isinstance(as_of, _dt.datetime) else as_of
        model, version = forecast.load_forecaster(spark, model_root, as_of)
        feats = live_features(spark, stations, snapshots.current(), None, as_of, seasonal=demand.slot_mean(next_hour(as_of)))
        scored = forecast.score(model, feats, version).withColumn(
            "generated_at", F.to_timestamp(F.lit(as_of.isoformat(sep=" "))))
        predictions.merge_batch(scored, batch_id)

    _run(poll_stream(spark, landing_dir, "status_polls", max_files_per_trigger), status_batch,
         f"{state_dir}/checkpoints/forecast", available_now)
    return predictions.current()


def start_live_status_ingest(spark: SparkSession, landing_dir: str, stored_stations: DataFrame,
                             stored_snapshots: DataFrame, state_dir: str,
                             trigger: str = "12 minutes"):
    """Start the ingest as one long-running stream; returns its query handle.

    Information and status polls arrive in the same stream (a path glob over
    both feeds), and each micro-batch upserts its stations before appending
    its snapshots, so the order holds within every poll cycle.
    """
    stations = StationStore(spark, state_dir)
    snapshots = SnapshotStore(spark, state_dir, stored_snapshots)
    latest = LatestStatusStore(spark, state_dir)
    stations.seed(stored_stations)
    latest.seed(stored_snapshots)
    source = (spark.readStream.schema(POLLS)
              .parquet(f"{landing_dir.rstrip('/')}/{{info_polls,status_polls}}*")
              .withColumn("feed", F.when(F.col("_metadata.file_path").contains("/info_polls"),
                                         "info").otherwise("status")))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        info = df.where(F.col("feed") == "info").drop("feed")
        if info.limit(1).count():
            stations.merge_batch(info, batch_id)
            record_rejected(feeds.validate_info_polls(info), state_dir, "info", batch_id)
        status = df.where(F.col("feed") == "status").drop("feed")
        verdicts = snapshots.append_batch(status, latest, batch_id)
        record_rejected(verdicts, state_dir, "status", batch_id)
        df.unpersist()

    return (source.writeStream.foreachBatch(batch)
            .option("checkpointLocation", f"{state_dir}/checkpoints/live_status")
            .trigger(processingTime=trigger).start())
