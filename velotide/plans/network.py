"""Plans over the maintained demand, the snapshot history and the polls: how the network
runs short, and where bikes go.

Each ``*_SQL`` constant is a DuckDB statement that states what the plan of the same name
returns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from velotide.operators import flows, nearby, outages
from velotide.operators.reports import latest_status
from velotide.plans import reports
from velotide.plans.common import stations, table, trips
from velotide.plans.ingest import status_elements_cte
from velotide.plans.trips import VALID_TRIPS_CTE
from velotide.session import shared_dir
from velotide.sources import feeds
from velotide.sources.store import append_missing

FLEET_AVAILABILITY_SQL = f"""WITH {status_elements_cte("collector_polls")},
firsts AS (
  SELECT * FROM snapshot_rows WHERE poll_id IN (SELECT poll_id FROM verdicts WHERE reason IS NULL)
  QUALIFY row_number() OVER (PARTITION BY poll_id, station_id ORDER BY pos) = 1
)
SELECT poll_id, fetched_at, count(*) AS stations, CAST(sum(num_bikes_available) AS BIGINT) AS bikes,
       CAST(sum(num_docks_available) AS BIGINT) AS docks, count(*) FILTER (WHERE num_bikes_available = 0) AS empty_stations,
       count(*) FILTER (WHERE num_docks_available = 0) AS full_stations
FROM firsts GROUP BY poll_id, fetched_at
"""

EPISODES_CTE = """
ordered AS (
  SELECT station_id, ts, lead(ts) OVER w AS next, row_number() OVER w AS n, num_bikes_available AS bikes,
         num_docks_available AS docks
  FROM status_history WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
short AS (
  SELECT 'stockout' AS risk_type, * FROM ordered WHERE bikes = 0
  UNION ALL SELECT 'overflow', * FROM ordered WHERE docks = 0
),
islands AS (
  SELECT *, n - row_number() OVER (PARTITION BY station_id, risk_type ORDER BY n) AS island FROM short
),
episodes AS (
  SELECT station_id, risk_type, min(ts) AS started_at,
         CASE WHEN count(next) = count(*) THEN max(next) END AS ended_at, count(*) AS snapshots
  FROM islands GROUP BY station_id, risk_type, island
)"""

OUTAGE_EPISODES_SQL = f"""WITH {EPISODES_CTE}
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS minutes FROM episodes
"""

OUTAGE_RELIEF_SQL = f"""WITH {EPISODES_CTE},
places AS (
  SELECT DISTINCT station_id, lat, lon FROM station_registry WHERE lat IS NOT NULL AND lon IS NOT NULL
),
others AS (
  SELECT e.station_id, e.risk_type, e.started_at, b.station_id AS relief_station_id,
         CAST(round(2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS INTEGER) AS distance_m
  FROM episodes e JOIN places a USING (station_id) JOIN places b ON b.station_id <> e.station_id
),
nearest AS (
  SELECT o.* FROM others o ASOF JOIN status_history h ON h.station_id = o.relief_station_id AND h.ts <= o.started_at
  WHERE CASE o.risk_type WHEN 'stockout' THEN h.num_bikes_available > 0 AND h.is_renting
        ELSE h.num_docks_available > 0 AND h.is_returning END
  QUALIFY row_number() OVER (PARTITION BY o.station_id, o.risk_type, o.started_at
                             ORDER BY o.distance_m, o.relief_station_id) = 1
)
SELECT e.station_id, e.risk_type, e.started_at, (epoch_us(e.ended_at) - epoch_us(e.started_at)) / 6e7 AS minutes,
       n.relief_station_id, n.distance_m
FROM episodes e LEFT JOIN nearest n USING (station_id, risk_type, started_at)
WHERE e.station_id IN (SELECT station_id FROM places)
"""

FLAG_LEAD_TIME_SQL = """
WITH found AS (
  SELECT f.station_id, f.ts, f.risk_type, f.model_version, f.severity_score,
         (SELECT min(h.ts) FROM status_history h WHERE h.station_id = f.station_id AND h.ts >= f.ts
            AND CASE f.risk_type WHEN 'stockout' THEN h.num_bikes_available
                                 WHEN 'overflow' THEN h.num_docks_available END = 0) AS outage_at
  FROM risk_flags f
)
SELECT *, (epoch_us(outage_at) - epoch_us(ts)) / 6e7 AS lead_minutes FROM found
"""

LOST_RIDES_SQL = """
WITH spans AS (
  SELECT station_id, ts, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS next, num_bikes_available = 0 AS no_bikes
  FROM status_history
),
parts AS (
  SELECT station_id, ts, next, no_bikes,
         unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', next), INTERVAL 1 HOUR)) AS clock
  FROM spans WHERE next > ts
),
hours AS (
  SELECT station_id, CAST(clock AS DATE) AS date, CAST(hour(clock) AS INTEGER) AS hour, sum(held) AS known,
         coalesce(sum(held) FILTER (WHERE no_bikes), 0) AS no_bikes
  FROM (SELECT *, epoch_us(least(next, clock + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, clock)) AS held FROM parts)
  GROUP BY ALL HAVING date IN (SELECT date FROM stored_demand)
),
undisturbed AS (
  SELECT h.station_id, h.hour, isodow(h.date) AS day, avg(coalesce(d.departures, 0)) AS usual
  FROM hours h LEFT JOIN stored_demand d USING (station_id, date, hour)
  WHERE h.known = 3600000000 AND h.no_bikes = 0 GROUP BY ALL
)
SELECT h.station_id, h.date, h.hour, h.no_bikes / 6e7 AS empty_minutes, u.usual AS usual_departures,
       u.usual * (h.no_bikes / 6e7) / 60 AS lost_departures
FROM hours h LEFT JOIN undisturbed u ON u.station_id = h.station_id AND u.hour = h.hour AND u.day = isodow(h.date)
WHERE h.no_bikes > 0
"""

STATION_EXCHANGE_SQL = f"""WITH {VALID_TRIPS_CTE},
pairs AS (
  SELECT start_station_id AS start_code, end_station_id AS end_code, count(*) AS trips FROM trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
)
SELECT p.start_code, p.end_code, p.trips, coalesce(r.trips, 0) AS return_trips, p.trips - coalesce(r.trips, 0) AS surplus
FROM pairs p LEFT JOIN pairs r ON r.start_code = p.end_code AND r.end_code = p.start_code
"""

STATION_FLOW_IMBALANCE_SQL = """
WITH slots AS (
  SELECT CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, hour, station_id, avg(net_flow) AS avg_net_flow, count(*) AS hours
  FROM stored_demand GROUP BY ALL
)
SELECT s.day_of_week, s.hour, s.station_id,
       CAST(row_number() OVER (PARTITION BY s.day_of_week, s.hour ORDER BY s.avg_net_flow DESC, s.station_id) AS INTEGER) AS rank,
       r.name AS station, r.lat, r.lon, s.avg_net_flow, s.hours
FROM slots s LEFT JOIN station_registry r USING (station_id)
"""

FORECAST_ACCURACY_BY_STATION_SQL = f"""WITH {reports.SPLIT_CTE},
scored AS (
  SELECT f.station_id, d.net_flow, f.predicted_value - d.net_flow AS error
  FROM split f LEFT JOIN stored_demand d ON d.station_id = f.station_id
    AND CAST(d.date AS TIMESTAMP) + d.hour * INTERVAL 1 HOUR = f.target_ts AT TIME ZONE 'UTC'
  WHERE f.kind = 'backtest'
)
SELECT station_id, count(*) AS forecasts, count(net_flow) AS scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY station_id
"""


def watch_fleet(spark: SparkSession, polls: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rejected polls below ``out_dir`` with the reason; the fleet at the others."""
    rejected = feeds.validate_feed(polls).where("not accepted").select("poll_id", "fetched_at", "reason")
    append_missing(spark, f"{out_dir}/rejected_polls", rejected, ["poll_id"], rejected.schema)
    return feeds.fleet_availability(polls)


def fleet_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes, docks, and empty and full stations at each accepted collector poll."""
    return watch_fleet(spark, table(spark, base_dir, "collector_polls"), f"{shared_dir(spark)}/velotide-fleet/{uuid4().hex}")


def outage_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spell in which a station stood without bikes or without free docks."""
    return outages.outage_episodes(table(spark, base_dir, "status_history"))


def outage_relief(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest station that could have helped riders when each outage began."""
    return nearby.outage_relief(outage_episodes(spark, base_dir), table(spark, base_dir, "status_history"),
                                stations(spark, base_dir))


def truck_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truck moves that bring stations to half full, by each station's newest snapshot."""
    return nearby.truck_moves(latest_status(table(spark, base_dir, "status_history")), stations(spark, base_dir))


def flag_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon after each stored risk flag the station really ran out."""
    return outages.flag_lead_time(table(spark, base_dir, "risk_flags"), table(spark, base_dir, "status_history"))


def lost_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures that empty stations probably lost, hour by hour."""
    return outages.lost_rides(table(spark, base_dir, "status_history"), table(spark, base_dir, "stored_demand"))


def station_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides between each pair of stations, and how one-sided they are."""
    return flows.station_exchange(trips(spark, base_dir))


def station_flow_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations ranked by net flow for each weekday and hour."""
    return flows.station_flow_imbalance(table(spark, base_dir, "stored_demand"), stations(spark, base_dir))


def forecast_accuracy_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's forecast error over the latest backtest."""
    latest = reports.split_live_backtest(spark, base_dir).where("kind = 'backtest'")
    return flows.forecast_accuracy_by_station(latest, table(spark, base_dir, "stored_demand"))
