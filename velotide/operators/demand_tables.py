"""The maintained demand tables: hourly demand, and its sums per hour and weekday.

Hourly demand is kept in monthly partitions. A load replaces the rows it recounts and
keeps all others. The seasonal table holds a sum and a count per station, weekday and
hour for each month, taken afresh for the months that changed since. So it never
drifts from the hourly table, whatever was stopped or repeated, and readers add up a
few rows per station instead of going through hours or trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.calendar import day_of_week, hour_ts, ts_literal
from velotide.operators.merge import upsert
from velotide.operators.stations import hand_over
from velotide.schemas import HOURLY_DEMAND, SEASONAL_DEMAND
from velotide.sources.swap import SwapTable

DEMAND_KEY = ["station_id", "date", "hour"]


def monthly_sums(demand: DataFrame) -> DataFrame:
    """Sum and number of the hourly net flows per station, month, weekday and hour."""
    return (demand.groupBy("station_id", F.date_format("date", "yyyyMM").alias("month"),
                           day_of_week("date").alias("day_of_week"), "hour")
            .agg(F.sum("net_flow").alias("net_flow_sum"), F.count("net_flow").alias("hours")))


def seasonal_demand(sums: DataFrame) -> DataFrame:
    """The monthly sums added up over all months."""
    return (sums.groupBy("station_id", "day_of_week", "hour")
            .agg(F.sum("net_flow_sum").alias("net_flow_sum"), F.sum("hours").alias("hours")))


class DemandTables:
    """Both tables, below ``path``. ``begin`` fills them once from earlier demand."""

    def __init__(self, spark: SparkSession, path: str):
        self.hourly = SwapTable(spark, f"{path}/hourly_demand", HOURLY_DEMAND, F.date_format("date", "yyyyMM"))
        self.monthly = SwapTable(spark, f"{path}/seasonal_demand", SEASONAL_DEMAND, F.col("month"))

    def begin(self, stored: DataFrame) -> "DemandTables":
        """Copy months of ``stored`` that the tables don't hold yet. Months appear one by
        one, so this is safe to stop and repeat."""
        missing = stored.where(~F.date_format("date", "yyyyMM").isin(list(self.hourly.versions()))).persist()
        if not missing.isEmpty():
            self.hourly.replace(missing)
        missing.unpersist()
        self._sum_up()
        return self

    def merge(self, counted: DataFrame) -> None:
        """Bring both tables up to date with newly counted hours, which are counted once."""
        counted = counted.persist()
        months = self.hourly.parts(counted)
        if months:
            self.hourly.replace(upsert(self.hourly.read(months), counted, DEMAND_KEY))
        counted.unpersist()
        self._sum_up()

    def hand_over(self, takeovers: DataFrame) -> None:
        """Give the hours of taken-over placeholders to the stations that took over. Only
        months with such hours are written."""
        months = self.hourly.parts(self.hourly.read().join(takeovers, "station_id", "left_semi"))
        if months:
            self.hourly.replace(hand_over(self.hourly.read(months), takeovers, ["date", "hour"]))
        self._sum_up()

    def _sum_up(self) -> None:
        """Take the sums afresh for every month that changed since they were taken."""
        summed = self.monthly.versions()
        stale = [month for month, version in self.hourly.versions().items() if summed.get(month, 0) < version]
        if stale:
            self.monthly.replace(monthly_sums(self.hourly.read(stale)), self.hourly.version())

    def seasonal(self) -> DataFrame:
        return seasonal_demand(self.monthly.read())

    def slot_mean(self, target: datetime) -> DataFrame:
        """Each station's mean net flow (``hist``) over all earlier hours of the weekday and
        hour of ``target`` (UTC): whole months as summed, and its own month by the hour."""
        month = target.strftime("%Y%m")
        of_month = self.hourly.read([month]).where(hour_ts("date", "hour") < ts_literal(target))
        sums = self.monthly.read([m for m in self.monthly.versions() if m < month]).unionByName(monthly_sums(of_month))
        return (sums.where((F.col("day_of_week") == target.weekday()) & (F.col("hour") == target.hour))
                .groupBy("station_id").agg((F.sum("net_flow_sum") / F.sum("hours")).alias("hist")))
