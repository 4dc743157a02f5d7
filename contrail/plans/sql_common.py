"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare jobs with.

The statements run over the landed tables registered as views under their own
names. They state results by brute force (range joins, full sorts), not the
way the Spark jobs compute them.
"""

from contrail.schemas import FLIGHT_SOURCE_COLUMNS, MEASURES


def iso_date_sql(col: str) -> str:
    """A strict yyyy-mm-dd date, else null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def hhmm_sql(col: str) -> str:
    """A one-to-four digit clock as an integer, else null."""
    return f"CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR)), '[0-9]{{1,4}}') THEN CAST(trim(CAST({col} AS VARCHAR)) AS INTEGER) END"


def clock_minutes_sql(col: str) -> str:
    """Minutes after midnight of a valid clock (2400 is 1440), else null."""
    v = hhmm_sql(col)
    return (
        f"CASE WHEN ({v}) = 2400 OR (({v}) // 100 <= 23 AND ({v}) % 100 <= 59) "
        f"THEN (({v}) // 100) * 60 + ({v}) % 100 END"
    )


def clip_sql(expr: str, low: int, high: int) -> str:
    """Clip into [low, high]; null stays null (DuckDB's greatest/least skip nulls)."""
    return f"CASE WHEN ({expr}) IS NOT NULL THEN least(greatest(({expr}), {low}), {high}) END"


def nan_null_sql(col: str) -> str:
    """NaN as null."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


FLIGHTS_CTE = """
fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1),
ft AS (
  SELECT *,
    ({date}) + ({dep}) * INTERVAL 1 MINUTE AS dep_ts,
    ({date}) + ({arr}) * INTERVAL 1 MINUTE AS arr_ts,
    CAST(coalesce(Cancelled, 0) AS INTEGER) AS target_cancelled,
    CAST(coalesce(ArrDel15, 0) AS INTEGER) AS target_delayed,
    CAST(coalesce(ArrDelay, 0) AS DOUBLE) AS target_delay_minutes
  FROM fl
)""".format(
    date=f"CAST({iso_date_sql('FlightDate')} AS TIMESTAMP)",
    dep=clock_minutes_sql("CRSDepTime"),
    arr=clock_minutes_sql("CRSArrTime"),
)

OBSERVATIONS_CTE = """
obs AS (
  SELECT airport, time, {measures}, fetched_at FROM weather
  QUALIFY row_number() OVER (PARTITION BY airport, time ORDER BY fetched_at DESC) = 1
)""".format(measures=", ".join(f"{nan_null_sql(m)} AS {m}" for m in MEASURES))


def nearest_cte(name: str, key: str, probe: str) -> str:
    """Nearest observation within 3 h per flight, by brute force."""
    return f"""
{name} AS (
  SELECT f.flight_id, o.time AS obs_time, {", ".join("o." + m for m in MEASURES)},
    row_number() OVER (PARTITION BY f.flight_id ORDER BY abs(date_diff('second', f.{probe}, o.time)), o.time) AS rn
  FROM ft f JOIN obs o ON o.airport = f.{key}
   AND o.time BETWEEN f.{probe} - INTERVAL 3 HOUR AND f.{probe} + INTERVAL 3 HOUR
)"""


LABELLED_DATASET_CTE = (
    "WITH "
    + FLIGHTS_CTE.strip()
    + ",\n"
    + OBSERVATIONS_CTE.strip()
    + ",\n"
    + nearest_cte("om", "Origin", "dep_ts").strip()
    + ",\n"
    + nearest_cte("dm", "Dest", "arr_ts").strip()
    + """,
ds AS (
  SELECT f.flight_id, {flight_cols}, f.archive,
    {origin}, {dest},
    f.target_cancelled, f.target_delayed, f.target_delay_minutes
  FROM ft f
  LEFT JOIN om ON om.flight_id = f.flight_id AND om.rn = 1
  LEFT JOIN dm ON dm.flight_id = f.flight_id AND dm.rn = 1
)
""".format(
        flight_cols=", ".join("f." + c for c in FLIGHT_SOURCE_COLUMNS),
        origin=", ".join(f"om.{m} AS origin_wx_{m}" for m in MEASURES),
        dest=", ".join(f"dm.{m} AS dest_wx_{m}" for m in MEASURES),
    )
)

LABELLED_FLIGHTS_CTE = "WITH " + FLIGHTS_CTE.strip() + "\n"
