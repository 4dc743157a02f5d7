"""Reference SQL (DuckDB) for the request jobs of ``contrail.plans.requests``."""

from contrail.plans.ingest_sql import FLATTEN_FORECAST_PAYLOADS_SQL
from contrail.plans.sql_common import iso_date_sql
from contrail.schemas import MEASURES


def _code(x: str) -> str:
    pattern = r"\(([A-Za-z]{3})\)"
    return (
        f"CASE WHEN {x} IS NULL OR trim({x}) = '' THEN NULL "
        f"WHEN regexp_matches({x}, '{pattern}') THEN upper(regexp_extract({x}, '{pattern}', 1)) "
        f"ELSE upper(substring(trim({x}), 1, 3)) END"
    )


_MINUTE = (
    "CASE WHEN regexp_full_match(dep_time, '[0-9]{1,2}:[0-9]{2}') "
    "AND CAST(split_part(dep_time, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(dep_time, ':', 2) AS INTEGER) <= 59 "
    "THEN CAST(split_part(dep_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(dep_time, ':', 2) AS INTEGER) END"
)

NORMALIZED_CTE = f"""
r AS (SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
n AS (
  SELECT request_id, received_at, carrier,
    CASE WHEN regexp_full_match(trim(flight_num), '[0-9]+') THEN TRY_CAST(trim(flight_num) AS INTEGER) END AS flight_num,
    {_code('origin')} AS origin, {_code('dest')} AS dest,
    {iso_date_sql('dep_date')} AS dep_date, {_MINUTE} AS dep_minute,
    carrier AS raw_carrier, flight_num AS raw_flight_num, origin AS raw_origin, dest AS raw_dest,
    dep_date AS raw_dep_date, dep_time AS raw_dep_time
  FROM r
)"""

NORMALIZE_REQUESTS_SQL = "WITH " + NORMALIZED_CTE.strip() + """
SELECT request_id, received_at, carrier, flight_num, origin, dest, dep_date, dep_minute FROM n"""

_MISSING = " OR ".join(
    f"raw_{c} IS NULL OR raw_{c} = ''" for c in ["carrier", "flight_num", "origin", "dest", "dep_date", "dep_time"]
)

VALIDATED_CTE = NORMALIZED_CTE.strip() + f""",
v AS (
  SELECT n.*,
    CASE WHEN {_MISSING} OR flight_num IS NULL THEN 'missing field'
         WHEN dep_date IS NULL THEN 'bad date'
         WHEN dep_date < CAST(received_at AS DATE) THEN 'past date'
         WHEN origin IS NULL OR origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) THEN 'unknown origin'
         WHEN dest IS NULL OR dest NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) THEN 'unknown destination'
         WHEN dep_minute IS NULL THEN 'bad time' END AS error
  FROM n
)"""

VALIDATE_REQUESTS_SQL = "WITH " + VALIDATED_CTE + "\nSELECT request_id, error FROM v"

def route_steps_cte(source: str) -> str:
    """Coordinates, distance, elapsed minutes and instants for the requests in ``source``."""
    return f"""
c AS (
  SELECT n.*, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
  FROM {source} AS n LEFT JOIN airports o ON o.iata = n.origin LEFT JOIN airports d ON d.iata = n.dest
),
h AS (
  SELECT *, CASE WHEN origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
    THEN round_even(3958.8 * 2 * asin(sqrt(least(
      pow(sin(radians(dest_lat - origin_lat) / 2), 2)
      + cos(radians(origin_lat)) * cos(radians(dest_lat)) * pow(sin(radians(dest_lon - origin_lon) / 2), 2), 1.0))), 1) END AS distance
  FROM c
),
e AS (
  SELECT *, CASE WHEN distance IS NULL THEN NULL WHEN distance <= 0 THEN 60
                 ELSE CAST(round_even(30 + distance / 500 * 60, 0) AS INTEGER) END AS elapsed_minutes,
    CAST(dep_date AS TIMESTAMP) + dep_minute * INTERVAL 1 MINUTE AS dep_ts
  FROM h
),
t AS (SELECT *, dep_ts + elapsed_minutes * INTERVAL 1 MINUTE AS arr_ts FROM e)"""


ROUTED_CTE = NORMALIZED_CTE.strip() + "," + route_steps_cte("n")

ATTACH_COORDINATES_SQL = "WITH " + ROUTED_CTE + """
SELECT request_id, origin_lat, origin_lon, dest_lat, dest_lon FROM t"""

ROUTE_DISTANCE_SQL = "WITH " + ROUTED_CTE + "\nSELECT request_id, distance FROM t"

ESTIMATE_ARRIVAL_SQL = "WITH " + ROUTED_CTE + """
SELECT request_id, elapsed_minutes, dep_ts, arr_ts,
  CAST(hour(arr_ts) * 100 + minute(arr_ts) AS INTEGER) AS arr_hhmm FROM t"""

PLAN_REQUEST_WEATHER_SOURCE_SQL = "WITH " + NORMALIZED_CTE.strip() + """,
ends AS (
  SELECT request_id, 'origin' AS "end", origin AS airport, dep_date, received_at FROM n WHERE dep_date IS NOT NULL
  UNION ALL
  SELECT request_id, 'dest', dest, dep_date, received_at FROM n WHERE dep_date IS NOT NULL
)
SELECT request_id, "end", airport, dep_date AS weather_date,
  CASE WHEN airport IS NULL OR airport NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) THEN NULL
       WHEN dep_date < CAST(received_at AS DATE) THEN 'archive' ELSE 'forecast' END AS source
FROM ends"""

NEAREST_FORECAST_SQL = "WITH " + VALIDATED_CTE + "," + route_steps_cte("v") + f""",
flat AS ({FLATTEN_FORECAST_PAYLOADS_SQL}),
fc AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY airport, time ORDER BY fetched_at DESC) = 1),
probes AS (
  SELECT request_id, 'origin' AS "end", origin AS airport, dep_ts AS probe_time FROM t WHERE error IS NULL
  UNION ALL
  SELECT request_id, 'dest', dest, arr_ts FROM t WHERE error IS NULL
),
cand AS (
  SELECT p.request_id, p."end", fc.time AS forecast_time, {", ".join("fc." + m for m in MEASURES)},
    row_number() OVER (PARTITION BY p.request_id, p."end"
                       ORDER BY abs(date_diff('second', p.probe_time, fc.time)), fc.time) AS rn
  FROM probes p JOIN fc ON fc.airport = p.airport AND p.probe_time IS NOT NULL
)
SELECT p.request_id, p."end", p.airport, p.probe_time, c.forecast_time,
  abs(date_diff('minute', p.probe_time, c.forecast_time))::BIGINT AS gap_minutes,
  {", ".join("c." + m for m in MEASURES)}
FROM probes p LEFT JOIN cand c ON c.request_id = p.request_id AND c."end" = p."end" AND c.rn = 1"""
