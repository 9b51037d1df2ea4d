"""Ingest plans: feed documents, station and snapshot merges, the trip ledger,
data-quality gates.

Merge plans return the table (or the rows to append) a job would write;
``velotide.plans.jobs`` and ``velotide.streaming`` persist them. Each
``*_SQL`` constant is a DuckDB statement that states what the plan of the same
name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.operators import ledger, quality
from velotide.operators import stations as station_ops
from velotide.operators.demand import hourly_station_demand
from velotide.operators.merge import new_rows
from velotide.operators.trips import trip_station_codes, trips_from_records
from velotide.plans.common import hourly_demand, stations, table, trips, valid_records
from velotide.plans.demand import HOURLY_DEMAND_CTE
from velotide.plans.trips import VALID_TRIPS_CTE
from velotide.sources import feeds

SNAPSHOT_KEY = ["station_id", "ts"]
SNAPSHOT_COLUMNS = ["station_id", "ts", "num_bikes_available", "num_docks_available",
                    "is_renting", "is_returning"]

_INFO_JSON = ('{"data": {"stations": [{"station_id": "VARCHAR", "short_name": "VARCHAR", '
              '"name": "VARCHAR", "lat": "DOUBLE", "lon": "DOUBLE", "capacity": "INTEGER"}]}}')

def _count_sql(name: str) -> str:
    """A listed count: 0 if missing, null if it is neither a number nor whole-number text."""
    value = f"json_extract(s, '$.{name}')"
    return f"""CASE WHEN {value} IS NULL THEN 0
         WHEN json_type({value}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type({value}) = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.{name}'), '-?[0-9]+'))
         THEN CAST(trunc(CAST(json_extract_string(s, '$.{name}') AS DOUBLE)) AS INTEGER) END"""


def status_elements_cte(polls: str) -> str:
    """Parsed station-status documents of a table of polls, and a verdict on each."""
    return f"""
polls AS (SELECT DISTINCT ON (poll_id) poll_id, fetched_at, payload FROM {polls}),
parsed AS (
  SELECT poll_id, fetched_at,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.data.stations') = 'ARRAY'
              THEN CAST(json_extract(payload, '$.data.stations') AS JSON[]) ELSE [] END AS st
  FROM polls
),
elements AS (
  SELECT poll_id, fetched_at, unnest(range(len(st))) AS pos, unnest(st) AS s FROM parsed
),
snapshot_rows AS (
  SELECT poll_id, fetched_at, CAST(pos AS INTEGER) AS pos, json_extract_string(s, '$.station_id') AS station_id,
         coalesce(to_timestamp(nullif(TRY_CAST(json_extract_string(s, '$.last_reported') AS DOUBLE), 0)), fetched_at) AS ts,
         {_count_sql("num_bikes_available")} AS num_bikes_available,
         {_count_sql("num_docks_available")} AS num_docks_available,
         coalesce(lower(json_extract_string(s, '$.is_renting')) IN ('1', 'true'), false) AS is_renting,
         coalesce(lower(json_extract_string(s, '$.is_returning')) IN ('1', 'true'), false) AS is_returning
  FROM elements
),
element_reasons AS (
  SELECT poll_id, pos, num_bikes_available IS NULL OR num_docks_available IS NULL AS unreadable,
         CASE WHEN station_id IS NULL OR station_id = '' THEN 'empty_id'
              WHEN num_bikes_available < 0 OR num_docks_available < 0 THEN 'negative'
              WHEN num_bikes_available + num_docks_available > 500 THEN 'too_large' END AS reason
  FROM snapshot_rows
),
verdicts AS (
  SELECT p.poll_id, p.fetched_at, CAST(len(p.st) AS INTEGER) AS stations,
         CASE WHEN len(p.st) = 0 THEN 'empty'
              WHEN (SELECT bool_or(r.unreadable) FROM element_reasons r WHERE r.poll_id = p.poll_id) THEN 'not_a_number'
              ELSE (SELECT arg_min(r.reason, r.pos) FROM element_reasons r
                    WHERE r.poll_id = p.poll_id AND r.reason IS NOT NULL) END AS reason
  FROM parsed p
)"""


STATUS_ELEMENTS_CTE = status_elements_cte("status_polls")

PARSE_STATION_STATUS_SQL = f"WITH {STATUS_ELEMENTS_CTE} SELECT * FROM snapshot_rows"

VALIDATE_FEED_SQL = f"""WITH {STATUS_ELEMENTS_CTE}
SELECT poll_id, fetched_at, stations, reason IS NULL AS accepted, reason FROM verdicts
"""

APPEND_SNAPSHOTS_SQL = f"""WITH {STATUS_ELEMENTS_CTE},
accepted AS (
  SELECT r.* FROM snapshot_rows r JOIN verdicts v USING (poll_id) WHERE v.reason IS NULL
),
firsts AS (
  SELECT station_id, ts, num_bikes_available, num_docks_available, is_renting, is_returning
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at, poll_id, pos) = 1
)
SELECT f.* FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM status_history h
                  WHERE h.station_id = f.station_id AND h.ts = f.ts)
"""

INFO_ELEMENTS_CTE = f"""
info_parsed AS (
  SELECT poll_id, fetched_at,
         coalesce(json_transform(payload, '{_INFO_JSON}').data.stations, []) AS st
  FROM info_polls
),
info_verdicts AS (
  SELECT poll_id, fetched_at, CAST(len(st) AS INTEGER) AS stations,
         CASE WHEN len(st) = 0 THEN 'empty'
              WHEN len(list_filter(st, lambda x: x.station_id IS NULL OR x.name IS NULL)) > 0
                THEN 'missing_field' END AS reason
  FROM info_parsed
),
info_rows AS (
  SELECT poll_id, fetched_at, CAST(unnest(range(len(st))) AS INTEGER) AS pos, unnest(st) AS s
  FROM info_parsed
  WHERE len(list_filter(st, lambda x: x.station_id IS NULL OR x.name IS NULL)) = 0
),
station_info AS (
  SELECT poll_id, fetched_at, pos, s.station_id, s.short_name, s.name, s.lat, s.lon, s.capacity
  FROM info_rows
),
newest_poll AS (
  SELECT arg_max(poll_id, (fetched_at, poll_id)) AS poll_id, max(fetched_at) AS fetched_at
  FROM info_verdicts WHERE reason IS NULL
),
batch AS (
  SELECT i.* FROM station_info i JOIN newest_poll n USING (poll_id)
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY pos DESC) = 1
),
upserted AS (
  SELECT b.station_id, b.short_name, b.name, b.lat, b.lon, b.capacity,
         coalesce(r.first_seen, b.fetched_at) AS first_seen, b.fetched_at AS last_seen
  FROM batch b LEFT JOIN station_registry r USING (station_id)
  UNION ALL
  SELECT * FROM station_registry r WHERE r.station_id NOT IN (SELECT station_id FROM batch)
)"""

PARSE_STATION_INFORMATION_SQL = f"WITH {INFO_ELEMENTS_CTE} SELECT * FROM station_info"

VALIDATE_INFO_POLLS_SQL = f"""WITH {INFO_ELEMENTS_CTE}
SELECT poll_id, fetched_at, stations, reason IS NULL AS accepted, reason FROM info_verdicts
"""

UPSERT_STATIONS_SQL = f"WITH {INFO_ELEMENTS_CTE} SELECT * FROM upserted"

RESOLVE_FEEDS_SQL = """
WITH docs AS (
  SELECT poll_id, payload -> '$.data' AS data, json_keys(payload, '$.data') AS langs
  FROM feed_docs
),
chosen AS (
  SELECT poll_id, data,
         CASE WHEN list_contains(langs, 'en') THEN 'en' ELSE langs[1] END AS lang
  FROM docs WHERE len(langs) > 0
),
listed AS (
  SELECT poll_id,
         unnest(range(CAST(json_array_length(data, '$."' || lang || '".feeds') AS BIGINT))) AS pos,
         unnest(CAST(json_extract(data, '$."' || lang || '".feeds') AS
                     STRUCT(name VARCHAR, url VARCHAR)[])) AS f
  FROM chosen
)
SELECT poll_id, f.name AS feed_name, arg_max(f.url, pos) AS url FROM listed GROUP BY 1, 2
"""

MISSING_MONTHS_CTE = """
months AS (
  SELECT strftime(date_trunc('month', DATE '2025-01-15') - i * INTERVAL 1 MONTH, '%Y%m') AS yyyymm
  FROM range(1, 13) t(i)
),
offered AS (
  SELECT DISTINCT regexp_extract(key, '^([0-9]{6})-rivercycle-tripdata\\.zip$', 1) AS yyyymm
  FROM archive_keys WHERE regexp_matches(key, '^([0-9]{6})-rivercycle-tripdata\\.zip$')
),
missing AS (
  SELECT yyyymm, CAST(strptime(yyyymm, '%Y%m') AS DATE) AS month_start,
         CAST(strptime(yyyymm, '%Y%m') + INTERVAL 1 MONTH AS DATE) AS month_end
  FROM months WHERE yyyymm IN (SELECT yyyymm FROM offered)
    AND yyyymm NOT IN (SELECT yyyymm FROM loaded_months)
)"""

MISSING_MONTHS_SQL = f"WITH {MISSING_MONTHS_CTE} SELECT * FROM missing"

# Newly loadable months (valid monthly archive) and their valid records.
LOADING_CTE = f"""{MISSING_MONTHS_CTE}, {VALID_TRIPS_CTE},
loading AS (
  SELECT m.*, m.yyyymm || '-rivercycle-tripdata.zip' AS archive FROM missing m
  WHERE m.yyyymm || '-rivercycle-tripdata.zip' IN (SELECT archive FROM valid_archives)
)"""

RECORD_LOADED_MONTHS_SQL = f"""WITH {LOADING_CTE}
SELECT l.yyyymm, CAST((SELECT count(*) FROM csv_rows c WHERE c.archive = l.archive) AS INTEGER)
         AS row_count, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS loaded_at
FROM loading l
UNION ALL
SELECT * FROM loaded_months WHERE yyyymm NOT IN (SELECT yyyymm FROM loading)
"""

HISTORICAL_TRIP_BACKFILL_SQL = f"""WITH {LOADING_CTE},
present AS (
  SELECT ride_id FROM csv_rows
  WHERE substr(archive, 1, 6) IN (SELECT yyyymm FROM loaded_months) AND ride_id IS NOT NULL
)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id,
       member_casual
FROM csv_rows
WHERE archive IN (SELECT archive FROM loading) AND ride_id IS NOT NULL
  AND ride_id NOT IN (SELECT ride_id FROM present)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY archive, member, line_no) = 1
"""

UPSTREAM_READINESS_SQL = f"""WITH {VALID_TRIPS_CTE}
SELECT (SELECT count(*) FROM status_history
        WHERE ts >= TIMESTAMPTZ '2024-12-31 11:00:00+00') > 0
       AND (SELECT count(*) FROM trips) > 0 AS ready,
       (SELECT max(ts) FROM status_history) AS latest_snapshot,
       (SELECT count(*) FROM status_history
        WHERE ts >= TIMESTAMPTZ '2024-12-31 11:00:00+00') AS recent_snapshots,
       (SELECT count(*) FROM trips) AS trip_count,
       '20241231T120000Z' AS model_version
"""

REGISTER_LEGACY_STATIONS_SQL = f"""WITH {VALID_TRIPS_CTE},
pairs AS (
  SELECT archive, member, line_no, 0 AS side, start_station_id AS code,
         start_station_name AS name FROM csv_rows
  UNION ALL
  SELECT archive, member, line_no, 1, end_station_id, end_station_name FROM csv_rows
),
codes AS (
  SELECT code, arg_min(name, (archive, member, line_no, side)) AS name
  FROM pairs WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY code
)
SELECT 'legacy:' || code AS station_id, code AS short_name, name, CAST(NULL AS DOUBLE) AS lat,
       CAST(NULL AS DOUBLE) AS lon, CAST(NULL AS INTEGER) AS capacity,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS first_seen,
       TIMESTAMPTZ '2025-01-15 00:00:00+00' AS last_seen
FROM codes
WHERE code NOT IN (SELECT short_name FROM station_registry WHERE short_name IS NOT NULL)
"""


STATION_CODE_CONFLICTS_SQL = f"""WITH {INFO_ELEMENTS_CTE}, {VALID_TRIPS_CTE},
pairs AS (
  SELECT archive, member, line_no, 0 AS side, start_station_id AS code,
         start_station_name AS name FROM csv_rows
  UNION ALL
  SELECT archive, member, line_no, 1, end_station_id, end_station_name FROM csv_rows
),
codes AS (
  SELECT code, arg_min(name, (archive, member, line_no, side)) AS name
  FROM pairs WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY code
),
all_stations AS (
  SELECT station_id, short_name FROM upserted
  UNION ALL
  SELECT 'legacy:' || code, code FROM codes
  WHERE code NOT IN (SELECT short_name FROM upserted WHERE short_name IS NOT NULL)
),
ends AS (
  SELECT start_station_id AS code FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL SELECT end_station_id FROM trips WHERE end_station_id IS NOT NULL
),
endpoint_counts AS (SELECT code, count(*) AS endpoints FROM ends GROUP BY code),
held AS (
  SELECT short_name AS code, count(*) AS holders, list_sort(list(station_id)) AS stations
  FROM all_stations WHERE short_name IS NOT NULL GROUP BY short_name
)
SELECT 'duplicate_code' AS kind, h.code, h.stations, coalesce(e.endpoints, 0) AS endpoints
FROM held h LEFT JOIN endpoint_counts e USING (code) WHERE h.holders >= 2
UNION ALL
SELECT 'unregistered_code', e.code, CAST([] AS VARCHAR[]), e.endpoints
FROM endpoint_counts e WHERE e.code NOT IN (SELECT code FROM held)
"""

REFRESH_HOURLY_DEMAND_SQL = f"""WITH {LOADING_CTE},
named AS (
  SELECT start_station_id AS code FROM csv_rows WHERE start_station_name IS NOT NULL
  UNION SELECT end_station_id FROM csv_rows WHERE end_station_name IS NOT NULL
),
known_stations AS (
  SELECT station_id, short_name FROM station_registry
  UNION ALL
  SELECT 'legacy:' || code, code FROM named WHERE code IS NOT NULL
    AND code NOT IN (SELECT short_name FROM station_registry WHERE short_name IS NOT NULL)
),
span AS (SELECT min(month_start) AS lo, max(month_end) AS hi FROM loading),
ends AS (
  SELECT start_station_id AS code, started_at AS ts, 1 AS dep FROM trips
  UNION ALL SELECT end_station_id, ended_at, 0 FROM trips
),
counted AS (
  SELECT code, CAST(ts AS DATE) AS date, CAST(extract(hour FROM ts) AS INTEGER) AS hour,
         count(*) FILTER (WHERE dep = 1) AS departures,
         count(*) FILTER (WHERE dep = 0) AS arrivals
  FROM ends, span
  WHERE code IS NOT NULL AND ts >= CAST(span.lo AS TIMESTAMPTZ) AND ts < CAST(span.hi AS TIMESTAMPTZ)
  GROUP BY 1, 2, 3
)
SELECT s.station_id, c.date, c.hour, CAST(c.departures AS INTEGER) AS departures,
       CAST(c.arrivals AS INTEGER) AS arrivals, CAST(c.departures - c.arrivals AS INTEGER) AS net_flow
FROM counted c JOIN known_stations s ON s.short_name = c.code
"""


def _dup_rows_sql(table: str, keys: str, where: str = "true") -> str:
    return (f"(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {where} GROUP BY {keys} HAVING count(*) > 1))")


CHECK_CONSTRAINTS_SQL = f"""WITH {HOURLY_DEMAND_CTE},
codes AS (SELECT DISTINCT short_name AS code FROM station_registry WHERE short_name IS NOT NULL)
SELECT 'stations_pk' AS rule, 'stations' AS table_name,
       {_dup_rows_sql("station_registry", "station_id")} AS violations
UNION ALL SELECT 'stations_short_name_unique', 'stations',
       {_dup_rows_sql("station_registry", "short_name", "short_name IS NOT NULL")}
UNION ALL SELECT 'stations_name_not_null', 'stations',
       (SELECT count(*) FROM station_registry WHERE name IS NULL)
UNION ALL SELECT 'snapshots_pk', 'snapshots', {_dup_rows_sql("status_history", "station_id, ts")}
UNION ALL SELECT 'snapshots_station_fk', 'snapshots',
       (SELECT count(*) FROM status_history WHERE station_id IS NOT NULL
          AND station_id NOT IN (SELECT station_id FROM station_registry))
UNION ALL SELECT 'snapshot_counts_nonnegative', 'snapshots',
       (SELECT count(*) FROM status_history
        WHERE num_bikes_available < 0 OR num_docks_available < 0)
UNION ALL SELECT 'trips_pk', 'trips', {_dup_rows_sql("trips", "ride_id")}
UNION ALL SELECT 'trips_start_fk', 'trips',
       (SELECT count(*) FROM trips WHERE start_station_id IS NOT NULL
          AND start_station_id NOT IN (SELECT code FROM codes))
UNION ALL SELECT 'trips_end_fk', 'trips',
       (SELECT count(*) FROM trips WHERE end_station_id IS NOT NULL
          AND end_station_id NOT IN (SELECT code FROM codes))
UNION ALL SELECT 'demand_pk', 'demand', {_dup_rows_sql("demand", "station_id, date, hour")}
UNION ALL SELECT 'demand_station_fk', 'demand',
       (SELECT count(*) FROM demand WHERE station_id NOT IN (SELECT station_id FROM station_registry))
UNION ALL SELECT 'demand_hour_range', 'demand',
       (SELECT count(*) FROM demand WHERE hour < 0 OR hour > 23)
"""


def resolve_feeds(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """Feed name to URL per discovery document, for the requested language."""
    return feeds.resolve_feeds(table(spark, base_dir, "feed_docs"), lang)


def parse_station_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per station listed in each information poll."""
    return feeds.parse_station_information(table(spark, base_dir, "info_polls"))


def parse_station_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed snapshot row per station listed in each status poll."""
    return feeds.parse_station_status(table(spark, base_dir, "status_polls"))


def validate_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per status poll: accepted or the first rejection reason."""
    return feeds.validate_feed(table(spark, base_dir, "status_polls"))


def validate_info_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per information poll."""
    return feeds.validate_info_polls(table(spark, base_dir, "info_polls"))


def upsert_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored stations after merging the newest accepted information poll."""
    return station_ops.upsert_stations(stations(spark, base_dir),
                                       table(spark, base_dir, "info_polls"))


def append_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots of accepted polls whose (station, report time) is not stored."""
    return new_snapshot_rows(table(spark, base_dir, "status_history"),
                             table(spark, base_dir, "status_polls"))


def new_snapshot_rows(stored: DataFrame, status_polls: DataFrame) -> DataFrame:
    """First write wins: the earliest poll by (fetched_at, poll_id), then the
    lowest position, supplies a key's row; stored keys are never changed.

    Only stored keys inside the batch's time range can collide, so the
    stored side is bounded by two literal times read from a one-row
    aggregate of the batch, which lets the scan skip the rest of history.
    """
    batch = feeds.accepted_snapshots(status_polls)
    span = batch.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if span["lo"] is not None:
        stored = stored.where((F.col("ts") >= F.lit(span["lo"]).cast("timestamp"))
                              & (F.col("ts") <= F.lit(span["hi"]).cast("timestamp")))
    return new_rows(stored, batch, SNAPSHOT_KEY, ["fetched_at", "poll_id", "pos"]).select(
        *SNAPSHOT_COLUMNS)


def register_legacy_stations(spark: SparkSession, base_dir: str,
                             as_of=ledger.DEFAULT_AS_OF) -> DataFrame:
    """Placeholder stations for named trip codes no stored station carries."""
    return station_ops.register_legacy_stations(
        stations(spark, base_dir), trip_station_codes(valid_records(spark, base_dir)), as_of)


def stations_after_ingest(spark: SparkSession, base_dir: str,
                          as_of=ledger.DEFAULT_AS_OF) -> DataFrame:
    """Stations after the information merge plus placeholder registration."""
    merged = station_ops.upsert_stations(stations(spark, base_dir),
                                         table(spark, base_dir, "info_polls"))
    legacy = station_ops.register_legacy_stations(
        merged, trip_station_codes(valid_records(spark, base_dir)), as_of)
    return merged.unionByName(legacy)


def station_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes held by several stations, and trip codes no station holds."""
    return station_ops.station_code_conflicts(stations_after_ingest(spark, base_dir),
                                              trips(spark, base_dir))


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of every stored-table rule, zeros included."""
    return quality.check_constraints(stations(spark, base_dir),
                                     table(spark, base_dir, "status_history"),
                                     trips(spark, base_dir), hourly_demand(spark, base_dir))


def upstream_readiness(spark: SparkSession, base_dir: str,
                       as_of=quality.DEFAULT_READY_AS_OF) -> DataFrame:
    """Whether daily training may run, with the run's version."""
    return quality.upstream_readiness(table(spark, base_dir, "status_history"),
                                      trips(spark, base_dir), as_of)


def missing_months(spark: SparkSession, base_dir: str, as_of=ledger.DEFAULT_AS_OF,
                   lookback: int = ledger.DEFAULT_LOOKBACK) -> DataFrame:
    """Recent full months offered by the bucket but absent from the ledger."""
    return ledger.missing_months(spark, table(spark, base_dir, "archive_keys"),
                                 table(spark, base_dir, "loaded_months"), as_of, lookback)


def loading_months(spark: SparkSession, base_dir: str, as_of=ledger.DEFAULT_AS_OF,
                   lookback: int = ledger.DEFAULT_LOOKBACK) -> DataFrame:
    """Missing months whose monthly archive is valid, with that archive's name."""
    return ledger.loadable_months(missing_months(spark, base_dir, as_of, lookback),
                                  table(spark, base_dir, "archive_members"))


def record_loaded_months(spark: SparkSession, base_dir: str, as_of=ledger.DEFAULT_AS_OF,
                         loaded_at=ledger.DEFAULT_AS_OF) -> DataFrame:
    """The ledger after recording every newly loaded month."""
    return ledger.record_loaded_months(table(spark, base_dir, "loaded_months"),
                                       loading_months(spark, base_dir, as_of),
                                       valid_records(spark, base_dir), loaded_at)


def refresh_hourly_demand(spark: SparkSession, base_dir: str,
                          as_of=ledger.DEFAULT_AS_OF) -> DataFrame:
    """Hourly demand recomputed over the span of the newly loaded months, for stored
    stations and the placeholders of named codes that none of them has.

    The span is a single aggregate row read back as two dates, so the time
    filter reaches the trip scan as literals.
    """
    known = stations(spark, base_dir)
    known = known.unionByName(register_legacy_stations(spark, base_dir, as_of))
    span = ledger.refresh_range(loading_months(spark, base_dir, as_of)).first()
    if span is None or span["start"] is None:
        return hourly_station_demand(trips(spark, base_dir), known).limit(0)
    return hourly_station_demand(trips(spark, base_dir), known, span["start"], span["end"])


def historical_backfill_trips(records: DataFrame, loading: DataFrame,
                              loaded: DataFrame) -> DataFrame:
    """Trips the backfill appends: rides of valid archives of the months being
    loaded that no valid archive of an already loaded month holds."""
    month = F.regexp_extract("archive", r"^([0-9]{6})-", 1)
    present = (records.select("ride_id", month.alias("yyyymm"))
               .join(loaded.select("yyyymm"), "yyyymm", "left_semi").select("ride_id"))
    fresh = records.join(loading.select("archive"), "archive", "left_semi")
    return trips_from_records(fresh).join(present, "ride_id", "left_anti")


def historical_trip_backfill(spark: SparkSession, base_dir: str,
                             as_of=ledger.DEFAULT_AS_OF) -> DataFrame:
    """New trips appended by the backfill of every missing month."""
    return historical_backfill_trips(valid_records(spark, base_dir),
                                     loading_months(spark, base_dir, as_of),
                                     table(spark, base_dir, "loaded_months"))
