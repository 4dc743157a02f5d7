"""Reference SQL (DuckDB) for the jobs of ``contrail.plans.scoring``."""

from contrail.plans.requests_sql import route_steps_cte
from contrail.plans.sql_common import LABELLED_DATASET_CTE, clip_sql, clock_minutes_sql, hhmm_sql, iso_date_sql


def near_holiday_sql(day: str, profile: str) -> str:
    """1 within a day of a holiday of the calendar, else 0."""
    return f"CASE WHEN EXISTS (SELECT 1 FROM holidays x WHERE x.profile = '{profile}' AND abs(x.holiday - {day}) <= 1) THEN 1 ELSE 0 END"


# Per feature: its value in training, and in live scoring of the same flight.
_BOTH_VALUES = {
    "dep_hour": (clip_sql(hhmm_sql("CRSDepTime") + " // 100", 0, 23), "hour(dep_ts)"),
    "dep_minute": (clip_sql(hhmm_sql("CRSDepTime") + " % 100", 0, 59), "minute(dep_ts)"),
    "arr_hour": (
        clip_sql(hhmm_sql("CRSArrTime") + " // 100", 0, 23),
        "CASE WHEN hour(arr_ts) = 0 AND minute(arr_ts) = 0 THEN hour(dep_ts) + elapsed_minutes // 60 ELSE hour(arr_ts) END",
    ),
    "Month": ("Month", "month(dep_ts)"),
    "Quarter": ("Quarter", "quarter(dep_ts)"),
    "DayofMonth": ("DayofMonth", "day(dep_ts)"),
    "DayOfWeek": ("DayOfWeek", "isodow(dep_ts)"),
    "is_weekend": ("CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END", "CAST(isodow(dep_ts) >= 6 AS INTEGER)"),
    "is_holiday": (
        near_holiday_sql(f"({iso_date_sql('FlightDate')})", "training"),
        f"CASE WHEN dep_ts IS NOT NULL THEN {near_holiday_sql('CAST(dep_ts AS DATE)', 'serving')} END",
    ),
    "Distance": ("trained_miles", "distance"),
    "CRSElapsedTime": ("CRSElapsedTime", "elapsed_minutes"),
}
for _p in ("origin_wx_", "dest_wx_"):
    _BOTH_VALUES[_p + "total_precip"] = (f"{_p}rain + {_p}snowfall", f"coalesce({_p}rain, 0) + coalesce({_p}snowfall, 0)")
    _BOTH_VALUES[_p + "low_ceiling"] = tuple(f"CASE WHEN {_p}cloud_cover_low {rule} THEN 1 ELSE 0 END" for rule in ("> 85", ">= 80"))
    _BOTH_VALUES[_p + "low_vis"] = tuple(f"CASE WHEN {_p}visibility < {feet} THEN 1 ELSE 0 END" for feet in (15840, 5280))

_BLOCKS = """CASE WHEN {h} <= 5 THEN 'redeye' WHEN {h} <= 11 THEN 'morning' WHEN {h} <= 17 THEN 'afternoon'
       WHEN {h} <= 20 THEN 'evening' WHEN {h} <= 23 THEN 'night' END""".format(h=f"({_BOTH_VALUES['dep_hour'][0]})")
_SERVED_BLOCKS = """CASE WHEN {h} <= 5 THEN 'early_morning' WHEN {h} <= 8 THEN 'morning' WHEN {h} <= 11 THEN 'late_morning'
       WHEN {h} <= 14 THEN 'afternoon' WHEN {h} <= 17 THEN 'late_afternoon'
       WHEN {h} <= 20 THEN 'evening' WHEN {h} <= 23 THEN 'night' END""".format(h="hour(dep_ts)")

TRAINING_SERVING_SKEW_SQL = LABELLED_DATASET_CTE + f""",
k AS (SELECT * EXCLUDE (Distance), Distance AS trained_miles,
        CAST({iso_date_sql('FlightDate')} AS TIMESTAMP) + ({clock_minutes_sql('CRSDepTime')}) * INTERVAL 1 MINUTE AS departs FROM ds),
n AS (SELECT * EXCLUDE (departs), CAST(departs AS DATE) AS dep_date, hour(departs) * 60 + minute(departs) AS dep_minute FROM k),{route_steps_cte("n")},
p AS (""" + " UNION ALL ".join(
    f"\n  SELECT '{feature}' AS feature, CAST({trained} AS DOUBLE) AS t, CAST({served} AS DOUBLE) AS s FROM t"
    for feature, (trained, served) in _BOTH_VALUES.items()
) + f"""),
q AS (SELECT feature, CASE WHEN NOT isnan(t) THEN t END AS t, CASE WHEN NOT isnan(s) THEN s END AS s FROM p),
b AS (SELECT {_BLOCKS} AS t, {_SERVED_BLOCKS} AS s FROM t)
SELECT feature, count(*) FILTER (t IS NOT NULL AND s IS NOT NULL) AS n, count(*) FILTER ((t IS NULL) <> (s IS NULL)) AS one_missing,
  count(*) FILTER (t <> s) AS different, avg(s - t) AS mean_difference FROM q GROUP BY feature
UNION ALL
SELECT 'time_block', count(*) FILTER (t IS NOT NULL AND s IS NOT NULL), count(*) FILTER ((t IS NULL) <> (s IS NULL)),
  count(*) FILTER (t <> s), NULL FROM b"""
