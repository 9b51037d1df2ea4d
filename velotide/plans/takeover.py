"""Hand what was stored for placeholder stations to the live stations that have since
appeared with their codes.

Until then such a code is held twice, and demand can't be rebuilt without counting its
rides twice. The station table changes last, so a job that is stopped finds the same
placeholders again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators.demand_tables import DemandTables
from velotide.operators.stations import hand_over, placeholder_takeovers, shared_codes
from velotide.plans.common import table
from velotide.plans.ingest import INFO_ELEMENTS_CTE, upsert_stations
from velotide.schemas import CLUSTERS, STATIONS
from velotide.session import shared_dir
from velotide.sources.swap import SwapTable

PLACEHOLDER_TAKEOVER_SQL = f"""WITH {INFO_ELEMENTS_CTE},
takeovers AS (
  SELECT p.station_id, min(o.station_id) AS taken_by
  FROM upserted p JOIN upserted o ON o.short_name = p.short_name AND o.station_id <> p.station_id
  WHERE p.station_id = 'legacy:' || p.short_name GROUP BY p.station_id HAVING count(*) = 1
),
given AS (
  SELECT t.taken_by AS station_id, d.date, d.hour, d.departures, d.arrivals, d.net_flow
  FROM stored_demand d JOIN takeovers t USING (station_id)
)
SELECT station_id, date, hour, departures, arrivals, net_flow FROM stored_demand
WHERE station_id NOT IN (SELECT station_id FROM takeovers)
UNION ALL
SELECT * FROM given g WHERE NOT EXISTS (
  SELECT 1 FROM stored_demand d WHERE d.station_id = g.station_id AND d.date = g.date AND d.hour = g.hour)
"""


class Takeover:
    """The job's tables below ``out_dir``: demand, clusters, stations, and codes to settle by hand."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.demand = DemandTables(spark, out_dir)
        self.clusters = SwapTable(spark, f"{out_dir}/station_clusters", CLUSTERS, F.col("model_version"))
        self.stations = SwapTable(spark, f"{out_dir}/stations", STATIONS)
        self.conflicts = f"{out_dir}/shared_codes"

    def begin(self, stations: DataFrame, demand: DataFrame, clusters: DataFrame) -> "Takeover":
        """Fill tables that are still empty."""
        self.demand.begin(demand)
        for held, rows in ((self.clusters, clusters), (self.stations, stations)):
            if not held.version():
                held.replace(rows)
        return self

    def run(self) -> None:
        """Hand over demand and clusters, then remove the placeholders that were taken over."""
        stations = self.stations.read()
        takeovers = placeholder_takeovers(stations).persist()
        shared_codes(stations).write.mode("overwrite").parquet(self.conflicts)
        if not takeovers.isEmpty():
            self.demand.hand_over(takeovers)
            versions = self.clusters.parts(self.clusters.read().join(takeovers, "station_id", "left_semi"))
            if versions:
                self.clusters.replace(hand_over(self.clusters.read(versions), takeovers, ["model_version"]))
            self.stations.replace(stations.join(takeovers, "station_id", "left_anti").select(*STATIONS.fieldNames()))
        takeovers.unpersist()


def placeholder_takeover(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly demand table after all placeholders that can be were taken over."""
    job = Takeover(spark, f"{shared_dir(spark)}/velotide-takeovers/{uuid.uuid4().hex}").begin(
        upsert_stations(spark, base_dir), table(spark, base_dir, "stored_demand"), table(spark, base_dir, "station_groups"))
    job.run()
    return job.demand.hourly.read()
