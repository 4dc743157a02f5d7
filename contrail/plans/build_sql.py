"""Reference SQL (DuckDB) for the labelled-dataset jobs of ``contrail.plans.build``."""

from contrail.plans.sql_common import (
    LABELLED_DATASET_CTE,
    LABELLED_FLIGHTS_CTE,
    OBSERVATIONS_CTE,
    FLIGHTS_CTE,
    clip_sql,
    hhmm_sql,
    iso_date_sql,
    nan_null_sql,
    nearest_cte,
)
from contrail.schemas import MEASURES

LABELLED_DATASET_SQL = LABELLED_DATASET_CTE + "SELECT * FROM ds"

DATASET_SUMMARY_SQL = LABELLED_DATASET_CTE + f"""
SELECT count(*)::BIGINT AS rows,
  coalesce(sum(target_cancelled), 0)::BIGINT AS cancelled,
  100.0 * sum(target_cancelled) / count(*) AS cancel_pct,
  coalesce(sum(target_delayed), 0)::BIGINT AS delayed,
  100.0 * sum(target_delayed) / count(*) AS delay_pct,
  coalesce(avg(CASE WHEN target_delay_minutes > 0 THEN target_delay_minutes END), 0.0) AS mean_delay_minutes,
  count(DISTINCT Reporting_Airline)::BIGINT AS carriers,
  count(DISTINCT Origin)::BIGINT AS origins,
  count(DISTINCT Dest)::BIGINT AS destinations,
  min({iso_date_sql('FlightDate')}) AS first_date,
  max({iso_date_sql('FlightDate')}) AS last_date
FROM ds"""

WEATHER_MATCH_RATE_SQL = LABELLED_DATASET_CTE + """
SELECT count(*)::BIGINT AS rows,
  100.0 * count(origin_wx_temperature_2m) / nullif(count(*), 0) AS origin_match_pct,
  100.0 * count(dest_wx_temperature_2m) / nullif(count(*), 0) AS dest_match_pct
FROM ds"""

REPORT_BY_MONTH_SQL = LABELLED_DATASET_CTE + """
SELECT Month, count(*)::BIGINT AS rows,
  sum(target_cancelled)::BIGINT AS cancelled, sum(target_delayed)::BIGINT AS delayed,
  100.0 * sum(target_cancelled) / count(*) AS cancel_pct,
  100.0 * sum(target_delayed) / count(*) AS delay_pct,
  100.0 * count(origin_wx_temperature_2m) / count(*) AS origin_match_pct,
  100.0 * count(dest_wx_temperature_2m) / count(*) AS dest_match_pct
FROM ds GROUP BY Month"""

AIRPORT_DISRUPTION_RATES_SQL = LABELLED_DATASET_CTE + """
SELECT Origin, Month, count(*)::BIGINT AS flights,
  avg(target_cancelled::DOUBLE) AS cancel_rate,
  avg(CASE WHEN target_cancelled = 0 THEN target_delayed::DOUBLE END) AS delay_rate,
  100.0 * count(origin_wx_temperature_2m) / count(*) AS origin_match_pct
FROM ds WHERE Origin IS NOT NULL GROUP BY Origin, Month"""

CARRIER_DISRUPTION_RATES_SQL = LABELLED_FLIGHTS_CTE + f"""
SELECT f.Reporting_Airline, f.Month, any_value(c.name) AS carrier_name, count(*)::BIGINT AS flights,
  avg(target_cancelled::DOUBLE) AS cancel_rate,
  avg(CASE WHEN target_cancelled = 0 THEN target_delayed::DOUBLE END) AS delay_rate,
  avg(CASE WHEN target_cancelled = 0 THEN {nan_null_sql('ArrDelay')} END) AS mean_arr_delay
FROM ft f LEFT JOIN carriers c ON c.code = f.Reporting_Airline
GROUP BY f.Reporting_Airline, f.Month"""

COHORT_RATES_SQL = LABELLED_FLIGHTS_CTE + """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE target_cancelled = 0)::BIGINT AS operated,
  avg(target_cancelled::DOUBLE) AS cancel_rate,
  avg(CASE WHEN target_cancelled = 0 THEN target_delayed::DOUBLE END) AS delay_rate,
  avg(CASE WHEN target_cancelled = 0 AND target_delayed = 1 THEN target_delay_minutes END) AS mean_late_minutes
FROM ft"""

_DELAY_PAIRS = LABELLED_FLIGHTS_CTE + f""",
pairs AS (
  SELECT {nan_null_sql('ArrDelay')} AS actual, {nan_null_sql('DepDelay')} AS predicted FROM ft
  WHERE target_cancelled = 0
)
"""

REGRESSION_METRICS_SQL = _DELAY_PAIRS + """,
p AS (SELECT * FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL),
m AS (SELECT count(*)::BIGINT AS n, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  sum((actual - predicted) ^ 2) AS sse,
  sum((actual - (SELECT avg(actual) FROM p)) ^ 2) AS sst FROM p)
SELECT n, mae, rmse,
  CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2,
  CASE WHEN sst <> 0 AND n - 2 <> 0 THEN 1 - (sse / sst) * (n - 1) / (n - 2) END AS adj_r2
FROM m"""

SEGMENT_ERRORS_SQL = _DELAY_PAIRS + """,
p AS (SELECT * FROM pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL)
SELECT CASE WHEN actual > 0 THEN 'late' ELSE 'not_late' END AS segment,
  count(*)::BIGINT AS n, avg(abs(actual - predicted)) AS mae
FROM p WHERE EXISTS (SELECT 1 FROM p WHERE actual > 0)
GROUP BY 1"""

WEATHER_DISRUPTION_PROFILE_SQL = LABELLED_DATASET_CTE + f""",
b AS (
  SELECT *, {clip_sql(hhmm_sql('CRSDepTime') + ' // 100', 0, 23)} AS h FROM ds
)
SELECT CASE WHEN h BETWEEN 0 AND 5 THEN 'redeye' WHEN h BETWEEN 6 AND 11 THEN 'morning'
            WHEN h BETWEEN 12 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 20 THEN 'evening'
            WHEN h BETWEEN 21 AND 23 THEN 'night' END AS time_block,
  origin_wx_temperature_2m IS NOT NULL AS weather_known,
  CASE WHEN origin_wx_weather_code >= 50 THEN 1 ELSE 0 END AS adverse_wx,
  count(*)::BIGINT AS flights,
  avg(target_cancelled::DOUBLE) AS cancel_rate,
  avg(CASE WHEN target_cancelled = 0 THEN target_delayed::DOUBLE END) AS delay_rate
FROM b GROUP BY 1, 2, 3"""

SCHEDULED_TIMESTAMPS_SQL = "WITH " + FLIGHTS_CTE.strip() + "\nSELECT flight_id, dep_ts, arr_ts FROM ft"

ORIGIN_NEAREST_CTE = (
    "WITH " + FLIGHTS_CTE.strip() + ",\n" + OBSERVATIONS_CTE.strip() + ",\n"
    + nearest_cte("om", "Origin", "dep_ts").strip()
    + f""",
w AS (
  SELECT f.flight_id, f.Origin AS airport, f.dep_ts AS probe_time, om.obs_time,
    {", ".join("om." + m for m in MEASURES)}
  FROM ft f LEFT JOIN om ON om.flight_id = f.flight_id AND om.rn = 1
)
"""
)

ASOF_ORIGIN_WEATHER_SQL = ORIGIN_NEAREST_CTE + "SELECT * FROM w"

CONFORM_WEATHER_COLUMNS_SQL = "WITH " + OBSERVATIONS_CTE.strip() + f"""
SELECT airport, time, {", ".join(f"{m} AS origin_wx_{m}" for m in MEASURES)} FROM obs"""

DERIVE_LABELS_SQL = LABELLED_FLIGHTS_CTE + """
SELECT flight_id, target_cancelled, target_delayed, target_delay_minutes FROM ft"""

OPERATED_COHORT_SQL = LABELLED_FLIGHTS_CTE + """
SELECT flight_id, target_delayed, target_delay_minutes FROM ft WHERE target_cancelled = 0"""

CLOCK_FEATURES_SQL = LABELLED_FLIGHTS_CTE + f"""
SELECT flight_id,
  {clip_sql(hhmm_sql('CRSDepTime') + ' // 100', 0, 23)} AS dep_hour,
  {clip_sql(hhmm_sql('CRSDepTime') + ' % 100', 0, 59)} AS dep_minute,
  {clip_sql(hhmm_sql('CRSArrTime') + ' // 100', 0, 23)} AS arr_hour
FROM ft"""

CALENDAR_FEATURES_SQL = LABELLED_FLIGHTS_CTE + f""",
c AS (SELECT *, {iso_date_sql('FlightDate')} AS d FROM ft)
SELECT flight_id, Month, Quarter, DayofMonth, DayOfWeek,
  CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  month(d)::INTEGER AS date_month, quarter(d)::INTEGER AS date_quarter, day(d)::INTEGER AS date_day,
  isodow(d)::INTEGER AS date_weekday,
  CASE WHEN d IS NULL THEN NULL WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS date_is_weekend
FROM c"""

TIME_BLOCKS_SQL = LABELLED_FLIGHTS_CTE + f""",
h AS (SELECT flight_id, {clip_sql(hhmm_sql('CRSDepTime') + ' // 100', 0, 23)} AS dep_hour FROM ft)
SELECT flight_id, dep_hour,
  CASE WHEN dep_hour <= 5 THEN 'redeye' WHEN dep_hour <= 11 THEN 'morning' WHEN dep_hour <= 17 THEN 'afternoon'
       WHEN dep_hour <= 20 THEN 'evening' WHEN dep_hour <= 23 THEN 'night' END AS time_block,
  CASE WHEN dep_hour <= 5 THEN 'early_morning' WHEN dep_hour <= 8 THEN 'morning' WHEN dep_hour <= 11 THEN 'late_morning'
       WHEN dep_hour <= 14 THEN 'afternoon' WHEN dep_hour <= 17 THEN 'late_afternoon'
       WHEN dep_hour <= 20 THEN 'evening' WHEN dep_hour <= 23 THEN 'night' END AS time_block_serving
FROM h"""

WEATHER_FEATURES_SQL = ORIGIN_NEAREST_CTE + """
SELECT flight_id,
  temperature_2m - dew_point_2m AS temp_dew_spread,
  rain + snowfall AS total_precip,
  CASE WHEN weather_code >= 50 THEN 1 ELSE 0 END AS adverse_wx,
  CASE WHEN weather_code >= 95 THEN 1 ELSE 0 END AS tstorm,
  CASE WHEN cloud_cover_low > 85 THEN 1 ELSE 0 END AS low_ceiling,
  CASE WHEN visibility < 15840 THEN 1 ELSE 0 END AS low_vis,
  coalesce(rain, 0) + coalesce(snowfall, 0) AS total_precip_serving,
  CASE WHEN cloud_cover_low >= 80 THEN 1 ELSE 0 END AS low_ceiling_serving,
  CASE WHEN visibility < 5280 THEN 1 ELSE 0 END AS low_vis_serving
FROM w"""

FLAG_HOLIDAYS_SQL = LABELLED_FLIGHTS_CTE + f""",
d AS (SELECT flight_id, {iso_date_sql('FlightDate')} AS day FROM ft)
SELECT flight_id,
  CASE WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.profile = 'training' AND abs(h.holiday - d.day) <= 1) THEN 1 ELSE 0 END AS is_holiday,
  CASE WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.profile = 'serving' AND abs(h.holiday - d.day) <= 1) THEN 1 ELSE 0 END AS is_holiday_serving
FROM d"""

_CAUSES = [
    ("carrier", "A", "CarrierDelay"), ("weather", "B", "WeatherDelay"), ("system", "C", "NASDelay"),
    ("security", "D", "SecurityDelay"), ("late aircraft", "-", "LateAircraftDelay"),
]
DISRUPTION_CAUSE_REPORT_SQL = f"""
WITH ds AS ({LABELLED_DATASET_SQL}), w AS (
  SELECT *, CASE WHEN isnan(origin_wx_weather_code) THEN NULL ELSE origin_wx_weather_code END AS o,
            CASE WHEN isnan(dest_wx_weather_code) THEN NULL ELSE dest_wx_weather_code END AS d FROM ds
), f AS (SELECT *, coalesce(o >= 50, false) OR coalesce(d >= 50, false) AS adverse, o IS NOT NULL OR d IS NOT NULL AS known FROM w),
a AS (SELECT Reporting_Airline, 100.0 * count(*) FILTER (adverse) / nullif(count(*) FILTER (known), 0) AS all_adverse_pct FROM f GROUP BY 1),
c AS (""" + " UNION ALL ".join(f"""
  SELECT Reporting_Airline, '{cause}' AS cause,
         target_cancelled = 1 AND coalesce(CancellationCode = '{code}', false) AS cancelled,
         coalesce({column} > 0 AND NOT isnan({column}), false) AS delayed, {column} AS m, adverse, known FROM f""" for cause, code, column in _CAUSES) + """
)
SELECT Reporting_Airline, cause, count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (delayed) AS delayed,
       coalesce(sum(m) FILTER (delayed), 0.0) AS minutes,
       100.0 * count(*) FILTER ((cancelled OR delayed) AND adverse) / nullif(count(*) FILTER ((cancelled OR delayed) AND known), 0) AS adverse_pct,
       any_value(all_adverse_pct) AS all_adverse_pct
FROM c JOIN a USING (Reporting_Airline) GROUP BY 1, 2"""
