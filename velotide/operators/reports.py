"""Operational reports over stored snapshots, stations and model outputs.

"Latest" picks are grouped ``max_by`` / ``min_by`` aggregates, which Spark runs
with partial aggregation, so a station with many rows never sends them all to
one task. The chosen model version is a one-row DataFrame; joining on it is a
broadcast of a single row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velotide.functions.calendar import parse_utc, ts_literal

DEFAULT_AS_OF = _dt.datetime(2024, 12, 30, 12, 0)
RISK_TYPES = ("stockout", "overflow")
# Map centre used when no station has coordinates.
DEFAULT_CENTER = (40.73, -73.99)


def _newest_version(df: DataFrame, time_col: str) -> DataFrame:
    """One row: the version of the newest row (greatest version text on ties)."""
    return df.agg(
        F.max_by("model_version", F.struct(time_col, "model_version")).alias("model_version"),
        F.max(time_col).alias("newest_at"))


def latest_model_version(predictions: DataFrame, flags: DataFrame,
                         clusters: DataFrame) -> DataFrame:
    """Latest version of each stored model output: forecasts by generated_at,
    flags by the flagged snapshot's ts, clusters by computed_at."""
    parts = [("predictions", predictions, "generated_at"), ("flags", flags, "ts"),
             ("clusters", clusters, "computed_at")]
    frames = [_newest_version(df, col).select(F.lit(name).alias("output"), "model_version",
                                              "newest_at")
              for name, df, col in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_of_latest_version(df: DataFrame, time_col: str) -> DataFrame:
    """All rows of the newest version; an empty frame of the same schema if none."""
    version = _newest_version(df, time_col).select("model_version").where(
        F.col("model_version").isNotNull())
    return df.join(F.broadcast(version), "model_version", "left_semi").select(*df.columns)


def latest_predictions(predictions: DataFrame) -> DataFrame:
    return rows_of_latest_version(predictions, "generated_at")


def latest_clusters(clusters: DataFrame) -> DataFrame:
    return rows_of_latest_version(clusters, "computed_at")


def latest_anomaly_flags(flags: DataFrame) -> DataFrame:
    """Per station, the newest flag of the latest flag version: greatest ts,
    then greater severity, then risk type in ascending order."""
    current = rows_of_latest_version(flags, "ts")
    values = ["ts", "risk_type", "severity_score", "model_version"]
    picked = current.groupBy("station_id").agg(F.min_by(
        F.struct(*values),
        F.struct((-F.unix_micros("ts")).alias("t"), (-F.col("severity_score")).alias("s"),
                 F.col("risk_type").alias("r"))).alias("f"))
    return picked.select("station_id", *[F.col(f"f.{c}").alias(c) for c in values])


def latest_status(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot of each station."""
    values = [c for c in snapshots.columns if c != "station_id"]
    picked = snapshots.groupBy("station_id").agg(
        F.max_by(F.struct(*values), F.col("ts")).alias("s"))
    return picked.select("station_id", *[F.col(f"s.{c}").alias(c) for c in values])


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates (placeholders have none)."""
    return (stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("station_id", "short_name", "name", "lat", "lon", "capacity"))


def network_summary(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """One row: newest snapshot time, located-station count and their centre."""
    latest = snapshots.agg(F.max("ts").alias("latest_snapshot"))
    located = located_stations(stations).agg(
        F.count(F.lit(1)).alias("located_stations"),
        F.coalesce(F.avg("lat"), F.lit(DEFAULT_CENTER[0])).alias("center_lat"),
        F.coalesce(F.avg("lon"), F.lit(DEFAULT_CENTER[1])).alias("center_lon"))
    return latest.crossJoin(located)


def station_predictions(predictions: DataFrame) -> DataFrame:
    """Latest-version forecasts, numbered per station in target-hour order."""
    w = Window.partitionBy("station_id").orderBy("target_ts")
    return (latest_predictions(predictions)
            .select("station_id", F.row_number().over(w).alias("seq"), "target_ts",
                    "predicted_value", "model_version"))


def anomaly_history(flags: DataFrame) -> DataFrame:
    """Every stored flag, numbered per station by (ts, risk_type, model_version)."""
    w = Window.partitionBy("station_id").orderBy("ts", "risk_type", "model_version")
    return flags.select("station_id", F.row_number().over(w).alias("seq"), "ts", "risk_type",
                        "severity_score", "model_version")


def split_live_backtest(predictions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tag latest-version forecasts live (target after ``as_of``) or backtest,
    and mark each station's last live forecast as its headline."""
    cut = ts_literal(parse_utc(as_of))
    live = F.col("target_ts") > cut
    tagged = latest_predictions(predictions).select(
        "station_id", "target_ts", "predicted_value", "model_version",
        F.when(live, "live").otherwise("backtest").alias("kind"))
    # The per-station maximum is a small aggregate joined back on the station
    # key, so no station's rows need to meet in one window partition.
    last_live = tagged.where(F.col("kind") == "live").groupBy("station_id").agg(
        F.max("target_ts").alias("last_live"))
    return (tagged.join(last_live, "station_id", "left")
            .withColumn("headline", F.coalesce(F.col("target_ts") == F.col("last_live"),
                                               F.lit(False)))
            .drop("last_live"))


def _current(snapshots: DataFrame, latest: DataFrame | None) -> DataFrame:
    """The newest snapshot per station: a maintained latest-status table when
    one is given (no history scan), else computed from the snapshots."""
    return latest if latest is not None else latest_status(snapshots)


def station_card(stations: DataFrame, snapshots: DataFrame, clusters: DataFrame,
                 latest: DataFrame | None = None) -> DataFrame:
    """Per distinct station name: the least station id with that name, its
    latest counts and report time, and its current cluster label."""
    chosen = (stations.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.min("station_id").alias("station_id")))
    status = _current(snapshots, latest).select(
        "station_id", "num_bikes_available", "num_docks_available",
        F.col("ts").alias("reported_at"))
    labels = latest_clusters(clusters).select("station_id", "cluster_label")
    return (chosen.join(status, "station_id", "left").join(labels, "station_id", "left")
            .select("name", "station_id", "num_bikes_available", "num_docks_available",
                    "reported_at", "cluster_label"))


def station_detail_report(card: DataFrame, split: DataFrame) -> DataFrame:
    """Station card plus the headline next-hour forecast and backtest count."""
    per_station = split.groupBy("station_id").agg(
        F.max(F.when(F.col("headline"), F.col("target_ts"))).alias("headline_target_ts"),
        F.max(F.when(F.col("headline"), F.col("predicted_value"))).alias("headline_value"),
        F.count_if(F.col("kind") == "backtest").alias("backtest_rows"))
    return (card.join(per_station, "station_id", "left")
            .select("name", "station_id", "num_bikes_available", "num_docks_available",
                    "reported_at", "cluster_label", "headline_target_ts", "headline_value",
                    F.coalesce(F.col("backtest_rows"), F.lit(0).cast("long"))
                    .alias("backtest_rows")))


def rebalancing_priority(flags: DataFrame, stations: DataFrame, snapshots: DataFrame,
                         clusters: DataFrame, risk_types=RISK_TYPES,
                         latest: DataFrame | None = None) -> DataFrame:
    """Stations at current risk, most severe first, with live counts and label.

    The ranked set has at most one row per station, so the global ranking
    window handles a table bounded by the station dimension.
    """
    current = latest_anomaly_flags(flags).where(F.col("risk_type").isin(list(risk_types)))
    located = located_stations(stations).select("station_id", F.col("name").alias("station"),
                                                "capacity")
    status = _current(snapshots, latest).select("station_id", "num_bikes_available",
                                                "num_docks_available")
    labels = latest_clusters(clusters).select("station_id", "cluster_label")
    joined = (current.join(located, "station_id", "left").join(status, "station_id", "left")
              .join(labels, "station_id", "left"))
    rank = F.row_number().over(Window.orderBy(F.desc("severity_score"), "station_id"))
    return joined.select(rank.alias("rank"), "station_id", "station", "risk_type",
                         "severity_score", "num_bikes_available", "num_docks_available",
                         "capacity", "cluster_label", F.col("ts").alias("flagged_at"))


def network_overview(stations: DataFrame, snapshots: DataFrame, flags: DataFrame,
                     clusters: DataFrame, labels=None,
                     latest: DataFrame | None = None) -> DataFrame:
    """Every located station with latest counts, current risk and cluster label.

    ``labels`` filters by cluster label; stations without a cluster are kept.
    """
    status = _current(snapshots, latest).select(
        "station_id", "num_bikes_available", "num_docks_available",
        F.col("ts").alias("status_ts"))
    risk = latest_anomaly_flags(flags).select("station_id", "risk_type", "severity_score")
    label = latest_clusters(clusters).select("station_id", "cluster_label")
    out = (located_stations(stations).join(status, "station_id", "left")
           .join(risk, "station_id", "left").join(label, "station_id", "left"))
    if labels is not None:
        out = out.where(F.col("cluster_label").isNull()
                        | F.col("cluster_label").isin(list(labels)))
    return out.select("station_id", "name", "lat", "lon", "capacity", "num_bikes_available",
                      "num_docks_available", "status_ts", "risk_type", "severity_score",
                      "cluster_label")


def predicted_vs_actual(split: DataFrame, demand: DataFrame) -> DataFrame:
    """Backtest forecasts beside the observed net flow of the same hour."""
    from velotide.functions.calendar import hour_ts
    actual = demand.select("station_id", hour_ts("date", "hour").alias("target_ts"),
                           F.col("net_flow").alias("actual_net_flow"))
    return (split.where(F.col("kind") == "backtest")
            .join(actual, ["station_id", "target_ts"], "left")
            .select("station_id", "target_ts", "predicted_value", "actual_net_flow",
                    (F.col("predicted_value") - F.col("actual_net_flow")).alias("error")))


def cluster_usage_profile(summary: DataFrame, clusters: DataFrame) -> DataFrame:
    """Usage summary of each currently clustered station, with its label and
    weekday-weekend ratio."""
    label = latest_clusters(clusters).select("station_id", "cluster_label")
    ratio = F.col("weekday_avg_departures") / (
        F.coalesce(F.col("weekend_avg_departures"), F.lit(0.0)) + F.lit(0.001))
    return summary.join(label, "station_id").select(
        "station_id", "cluster_label", "avg_trips_per_day", "weekday_avg_departures",
        "weekend_avg_departures", ratio.alias("weekday_weekend_ratio"))


def report_facets(clusters: DataFrame, flags: DataFrame, runs: DataFrame,
                  model_name: str = "demand_forecast") -> DataFrame:
    """Distinct filter values: current cluster labels, current risk types and
    metric names logged for the forecaster."""
    parts = [
        latest_clusters(clusters).select(F.lit("cluster_label").alias("facet"),
                                         F.col("cluster_label").alias("value")),
        latest_anomaly_flags(flags).select(F.lit("risk_type").alias("facet"),
                                           F.col("risk_type").alias("value")),
        runs.where(F.col("model_name") == model_name).select(
            F.lit("metric_name").alias("facet"), F.col("metric_name").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("value").isNotNull()).distinct()


def model_run_history(runs: DataFrame, model_name: str = "demand_forecast",
                      metric_name: str | None = None) -> DataFrame:
    """Logged metrics of one model in run order (bounded by the number of runs)."""
    rows = runs.where(F.col("model_name") == model_name)
    if metric_name is not None:
        rows = rows.where(F.col("metric_name") == metric_name)
    w = Window.orderBy("run_ts", "metric_name")
    return rows.select(F.row_number().over(w).alias("seq"), "run_ts", "metric_name",
                       "metric_value", "baseline_metric_value")
