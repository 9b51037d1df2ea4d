"""The monthly load of landed trip archives: stored trips, placeholder stations and
the maintained demand tables, each safe to stop anywhere and to run again."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import ledger
from velotide.operators.demand import hourly_station_demand
from velotide.operators.demand_tables import DemandTables
from velotide.operators.stations import register_legacy_stations
from velotide.operators.trips import trip_station_codes, trips_from_records
from velotide.plans.common import stations, table
from velotide.schemas import STATIONS, TRIPS
from velotide.session import shared_dir
from velotide.sources.landed import LoadedArchives, load_archives
from velotide.sources.store import append_missing, read_or_empty


@dataclass
class LandedLoad:
    """Where the load keeps its tables, all below ``out_dir``."""

    spark: SparkSession
    out_dir: str

    def trips(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.out_dir}/trips", TRIPS)

    def placeholders(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.out_dir}/placeholder_stations", STATIONS)

    def demand(self) -> DemandTables:
        return DemandTables(self.spark, self.out_dir)

    def load_trips(self, files: DataFrame) -> LoadedArchives:
        """Quarantine invalid archives with the reason, and append the trips of the valid
        ones whose ride ids aren't stored yet."""
        loaded = load_archives(files)
        rejected = loaded.verdicts.where("reason is not null")
        append_missing(self.spark, f"{self.out_dir}/quarantined_archives", rejected, ["archive"], rejected.schema)
        append_missing(self.spark, f"{self.out_dir}/trips", trips_from_records(loaded.records), ["ride_id"], TRIPS)
        return loaded

    def refresh_demand(self, loaded: LoadedArchives, registry: DataFrame, as_of=ledger.DEFAULT_AS_OF) -> None:
        """Register a placeholder for each named code that no station has, then recount
        every hour from the first to the last month that the valid archives' names give."""
        known = registry.unionByName(self.placeholders())
        added = register_legacy_stations(known, trip_station_codes(loaded.records), as_of)
        append_missing(self.spark, f"{self.out_dir}/placeholder_stations", added, ["station_id"], STATIONS)
        name = F.element_at(F.split("archive", "/"), -1)
        months = loaded.verdicts.where("reason is null").select(F.substring(name, 1, 6).alias("yyyymm"))
        span = ledger.refresh_range(ledger.with_month_bounds(months)).first()
        if span["start"] is not None:
            self.demand().merge(hourly_station_demand(
                trips_from_records(loaded.records), registry.unionByName(self.placeholders()), span["start"], span["end"]))


def run_landed_load(spark: SparkSession, files: DataFrame, registry: DataFrame, stored_demand: DataFrame,
                    out_dir: str) -> LandedLoad:
    """Load a folder of landed archives. ``stored_demand`` is what the demand tables
    begin with when ``out_dir`` is new."""
    load = LandedLoad(spark, out_dir)
    load.demand().begin(stored_demand)
    load.refresh_demand(load.load_trips(files), registry)
    return load


def _new_warehouse(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/velotide-loads/{uuid.uuid4().hex}"


def landed_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored trips after loading the landed archives into a new warehouse."""
    load = LandedLoad(spark, _new_warehouse(spark))
    load.load_trips(table(spark, base_dir, "landed_archives"))
    return load.trips()


def _refreshed(spark: SparkSession, base_dir: str) -> DemandTables:
    return run_landed_load(spark, table(spark, base_dir, "landed_archives"), stations(spark, base_dir),
                           table(spark, base_dir, "stored_demand"), _new_warehouse(spark)).demand()


def landed_demand_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly demand table after loading the landed archives."""
    return _refreshed(spark, base_dir).hourly.read()


def seasonal_demand_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's net flow per weekday and hour after loading the landed archives."""
    return _refreshed(spark, base_dir).seasonal()
