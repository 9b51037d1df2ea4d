"""Where bikes go: the exchange between stations, and each station's balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.calendar import day_of_week, hour_ts


def station_exchange(trips: DataFrame) -> DataFrame:
    """Rides from ``start_code`` to ``end_code``, back, and their difference.

    Both directions are counted in one aggregation on the unordered pair, so trips are
    never joined with themselves.
    """
    start, end = F.col("start_station_id"), F.col("end_station_id")
    pairs = (trips.where(start.isNotNull() & end.isNotNull())
             .groupBy(F.least(start, end).alias("a"), F.greatest(start, end).alias("b"))
             .agg(F.count_if(start <= end).alias("there"), F.count_if(start >= end).alias("back")))
    ways = F.array(F.struct(F.col("a").alias("start_code"), F.col("b").alias("end_code"), F.col("there").alias("trips"),
                            F.col("back").alias("return_trips")),
                   F.struct(F.col("b").alias("start_code"), F.col("a").alias("end_code"), F.col("back").alias("trips"),
                            F.col("there").alias("return_trips")))
    both = F.when(F.col("a") == F.col("b"), F.slice(ways, 1, 1)).otherwise(ways)
    return (pairs.select(F.inline(both)).where("trips > 0")
            .withColumn("surplus", F.col("trips") - F.col("return_trips")))


def station_flow_imbalance(demand: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations ranked by mean net flow within each weekday and hour: the first lose most
    bikes, the last gain most. Ties go to the smaller id; idle hours don't count."""
    slots = (demand.groupBy(day_of_week("date").alias("day_of_week"), "hour", "station_id")
             .agg(F.avg("net_flow").alias("avg_net_flow"), F.count("*").alias("hours")))
    order = Window.partitionBy("day_of_week", "hour").orderBy(F.desc("avg_net_flow"), "station_id")
    places = stations.select("station_id", F.col("name").alias("station"), "lat", "lon")
    return (slots.withColumn("rank", F.row_number().over(order)).join(places, "station_id", "left")
            .select("day_of_week", "hour", "station_id", "rank", "station", "lat", "lon", "avg_net_flow", "hours"))


def forecast_accuracy_by_station(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Mean absolute and root mean square error of each station's ``forecasts``. Only hours
    that ``demand`` has are scored; null without any."""
    observed = demand.select("station_id", hour_ts("date", "hour").alias("target_ts"), "net_flow")
    error = F.col("predicted_value") - F.col("net_flow")
    return (forecasts.join(observed, ["station_id", "target_ts"], "left").groupBy("station_id")
            .agg(F.count("*").alias("forecasts"), F.count("net_flow").alias("scored"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))
