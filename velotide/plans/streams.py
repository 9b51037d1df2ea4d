"""Streaming plans over the landed polls of a warehouse folder.

Each call runs its streams to completion (``availableNow``) with a fresh state
folder in the cluster's shared folder, and returns the resulting table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from velotide.models import store
from velotide.operators.demand_tables import DemandTables
from velotide.plans.common import hourly_demand, stations, table
from velotide.session import shared_dir
from velotide.streaming.ingest import run_live_demand_forecast, run_live_status_ingest, run_station_board

# When no stored forecaster predates the landed polls, the live stream first
# trains one on data up to this time, before the first landed poll.
LIVE_MODEL_AS_OF = _dt.datetime(2024, 12, 29)


def new_state_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    return (f"{shared_dir(spark)}/velotide-streams/{store.input_tag(base_dir)}/"
            f"{job}-{uuid.uuid4().hex[:12]}")


def live_status_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream landed polls into stations and snapshots; the snapshot table."""
    return run_live_status_ingest(
        spark, base_dir, stations(spark, base_dir), table(spark, base_dir, "status_history"),
        new_state_dir(spark, base_dir, "status"))


def live_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream status polls and forecast each station's next hour per batch."""
    from pyspark.sql import functions as F

    from velotide.models import forecast
    from velotide.plans.models import FIRST_TRIP, ensure_forecaster
    root = store.store_root(spark, base_dir)
    first_poll = table(spark, base_dir, "status_polls").agg(F.min("fetched_at")).first()[0]
    try:
        store.latest_version(spark, root, forecast.MODEL_NAME, first_poll or LIVE_MODEL_AS_OF)
    except store.NoModel:
        ensure_forecaster(spark, base_dir, LIVE_MODEL_AS_OF)
    state = new_state_dir(spark, base_dir, "forecast")
    return run_live_demand_forecast(
        spark, base_dir, stations(spark, base_dir), table(spark, base_dir, "status_history"),
        DemandTables(spark, f"{state}/demand").begin(hourly_demand(spark, base_dir, FIRST_TRIP)), root, state)


def live_station_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both collectors' polls into one current row per station."""
    return run_station_board(spark, base_dir, table(spark, base_dir, "status_history"), new_state_dir(spark, base_dir, "board"))


def _live_status_ingest_sql() -> str:
    from velotide.plans.ingest import APPEND_SNAPSHOTS_SQL
    return f"SELECT * FROM status_history UNION ALL SELECT * FROM ({APPEND_SNAPSHOTS_SQL})"


# The snapshot table after ingesting every landed poll: stored rows plus the
# first-write-wins rows of accepted polls.
LIVE_STATUS_INGEST_SQL = _live_status_ingest_sql()


def _live_station_board_sql() -> str:
    from velotide.plans.ingest import status_elements_cte
    both = "(SELECT * FROM status_polls UNION ALL SELECT * FROM collector_polls)"
    return f"""WITH {status_elements_cte(both)},
known AS (
  SELECT station_id, ts, num_bikes_available, num_docks_available, is_renting, is_returning, NULL AS fetched_at,
         NULL AS poll_id, NULL AS pos FROM status_history
  UNION ALL
  SELECT station_id, ts, num_bikes_available, num_docks_available, is_renting, is_returning, fetched_at, poll_id, pos
  FROM snapshot_rows WHERE poll_id IN (SELECT poll_id FROM verdicts WHERE reason IS NULL)
)
SELECT station_id, ts, num_bikes_available, num_docks_available, is_renting, is_returning FROM known
QUALIFY row_number() OVER (PARTITION BY station_id
  ORDER BY ts DESC, fetched_at NULLS FIRST, poll_id NULLS FIRST, pos NULLS FIRST) = 1
"""


# The newest snapshot of each station over the stored history and both feeds.
LIVE_STATION_BOARD_SQL = _live_station_board_sql()
