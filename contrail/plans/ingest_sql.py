"""Reference SQL (DuckDB) for the ingest and audit jobs of ``contrail.plans.ingest``."""

from contrail.plans.sql_common import (
    FLIGHTS_CTE,
    LABELLED_DATASET_CTE,
    OBSERVATIONS_CTE,
    clock_minutes_sql,
    hhmm_sql,
    iso_date_sql,
)
from contrail.schemas import CLOCK_COLUMNS, FLIGHT_SOURCE_COLUMNS, MEASURES


def _typed(c: str) -> str:
    if c == "FlightDate":
        return f"{iso_date_sql(c)} AS {c}"
    if c in CLOCK_COLUMNS:
        return f"{hhmm_sql(c)} AS {c}"
    return c


INGEST_FLIGHT_ARCHIVES_SQL = f"""
WITH fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1)
SELECT flight_id, {", ".join(_typed(c) for c in FLIGHT_SOURCE_COLUMNS)}, archive FROM fl"""

UNION_MONTHLY_BATCHES_SQL = "SELECT * FROM flights"

ARCHIVE_LANDING_REPORT_SQL = """
SELECT archive, count(*)::BIGINT AS rows, count(DISTINCT flight_id)::BIGINT AS flights,
  (count(*) - count(DISTINCT flight_id))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE NOT coalesce(
    Year = TRY_CAST(regexp_extract(archive, '^ontime_([0-9]{4})_([0-9]{2})\\.csv$', 1) AS INTEGER)
    AND Month = TRY_CAST(regexp_extract(archive, '^ontime_([0-9]{4})_([0-9]{2})\\.csv$', 2) AS INTEGER), false))::BIGINT AS late_rows
FROM flights GROUP BY archive"""

MERGE_WEATHER_OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE.strip() + "\nSELECT * FROM obs"

FLATTEN_FORECAST_PAYLOADS_SQL = f"""
WITH p AS (SELECT * FROM forecast_payloads QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
ok AS (
  SELECT * FROM p
  WHERE json_valid(body) AND json_type(json_extract(body, '$.hourly.time')) = 'ARRAY'
),
pos AS (
  SELECT ok.*, unnest(range(CAST(json_array_length(json_extract(body, '$.hourly.time')) AS BIGINT))) AS i FROM ok
),
t AS (
  SELECT *, json_extract_string(body, '$.hourly.time[' || i || ']') AS tt FROM pos
)
SELECT payload_id, airport, fetched_at,
  CAST(TRY_STRPTIME(tt, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
  {", ".join(f"TRY_CAST(json_extract_string(body, '$.hourly.{m}[' || i || ']') AS DOUBLE) AS {m}" for m in MEASURES)}
FROM t
WHERE regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_STRPTIME(tt, '%Y-%m-%dT%H:%M') IS NOT NULL"""

SCAN_DIMENSIONS_SQL = """
SELECT 'airport' AS kind, iata AS code, lat, lon, tz, CAST(NULL AS BIGINT) AS dot_id, city AS name FROM airports
UNION ALL
SELECT 'carrier', code, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), dot_id, name FROM carriers"""

EXPORT_DATASET_CSV_SQL = LABELLED_DATASET_CTE + """
SELECT flight_id, Origin, Dest, OriginCityName, DestCityName, FlightDate, target_cancelled, target_delayed,
  target_delay_minutes, origin_wx_temperature_2m, dest_wx_temperature_2m FROM ds"""

_AIRPORT_COUNTS = """
fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1),
ends AS (SELECT flight_id, Origin AS airport FROM fl UNION SELECT flight_id, Dest FROM fl),
counts AS (SELECT airport, count(*)::BIGINT AS n FROM ends WHERE airport IS NOT NULL GROUP BY airport),
m AS (SELECT DISTINCT airport, status FROM weather_manifest WHERE year = 2024)"""

PLAN_WEATHER_PULLS_SQL = "WITH " + _AIRPORT_COUNTS.strip() + """
SELECT c.airport, 2024 AS year,
  CASE WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata = c.airport) THEN 'no coordinates'
       WHEN EXISTS (SELECT 1 FROM m WHERE m.airport = c.airport AND m.status = 'stored') THEN 'cached'
       ELSE 'fetch' END AS action,
  c.n AS n_flights
FROM counts c"""

AIRPORT_UNIVERSE_SQL = """
SELECT Origin AS airport FROM flights WHERE Origin IS NOT NULL
UNION SELECT Dest FROM flights WHERE Dest IS NOT NULL"""

WEATHER_COVERAGE_AUDIT_SQL = "WITH " + _AIRPORT_COUNTS.strip() + """
SELECT c.airport,
  CASE WHEN NOT EXISTS (SELECT 1 FROM m WHERE m.airport = c.airport) THEN 'no file' ELSE 'empty (skipped)' END AS reason,
  c.n AS flights
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.airport = c.airport)
   OR EXISTS (SELECT 1 FROM m WHERE m.airport = c.airport AND m.status = 'empty')"""

FLIGHT_VALIDATION_REPORT_SQL = "WITH " + FLIGHTS_CTE.strip() + f""",
checks AS (
  SELECT
    count(*) FILTER (WHERE {iso_date_sql('FlightDate')} IS NULL) AS bad_date,
    count(*) FILTER (WHERE ({clock_minutes_sql('CRSDepTime')}) IS NULL) AS bad_departure_clock,
    count(*) FILTER (WHERE ({clock_minutes_sql('CRSArrTime')}) IS NULL) AS bad_arrival_clock,
    count(*) FILTER (WHERE Origin IS NULL OR Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)) AS unknown_origin,
    count(*) FILTER (WHERE Dest IS NULL OR Dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)) AS unknown_dest,
    count(*) FILTER (WHERE Reporting_Airline IS NULL OR Reporting_Airline NOT IN (SELECT code FROM carriers WHERE code IS NOT NULL)) AS unknown_carrier,
    count(*) FILTER (WHERE Origin = Dest) AS same_airport
  FROM ft
)
SELECT 'bad_date' AS "check", bad_date::BIGINT AS flights FROM checks
UNION ALL SELECT 'bad_departure_clock', bad_departure_clock::BIGINT FROM checks
UNION ALL SELECT 'bad_arrival_clock', bad_arrival_clock::BIGINT FROM checks
UNION ALL SELECT 'unknown_origin', unknown_origin::BIGINT FROM checks
UNION ALL SELECT 'unknown_dest', unknown_dest::BIGINT FROM checks
UNION ALL SELECT 'unknown_carrier', unknown_carrier::BIGINT FROM checks
UNION ALL SELECT 'same_airport', same_airport::BIGINT FROM checks"""

ENRICHED_FLIGHTS_SQL = LABELLED_DATASET_CTE + """
SELECT ds.flight_id, ds.target_cancelled, ds.target_delayed, ds.target_delay_minutes,
  om.obs_time AS origin_wx_time, ds.origin_wx_temperature_2m, ds.origin_wx_weather_code,
  dm.obs_time AS dest_wx_time, ds.dest_wx_temperature_2m, ds.dest_wx_weather_code
FROM ds LEFT JOIN om ON om.flight_id = ds.flight_id AND om.rn = 1
LEFT JOIN dm ON dm.flight_id = ds.flight_id AND dm.rn = 1"""
