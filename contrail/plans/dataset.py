"""The labelled dataset: flights, nearest weather at both ends, and labels.

One lazy plan: deduplicate landed flights on ``flight_id``, derive scheduled
instants, attach the origin observation nearest departure and the
destination observation nearest arrival (within three hours), and add the
labels. All reports over the labelled dataset start here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.clocks import iso_date
from contrail.operators.asof import intervals_by_day, join_intervals, ownership_intervals
from contrail.operators.labels import label_columns
from contrail.operators.schedule import schedule_columns
from contrail.operators.weather import conform_measures, current_observations
from contrail.schemas import DEST_PREFIX, FLIGHT_SOURCE_COLUMNS, LABELS, MEASURES, ORIGIN_PREFIX
from contrail.session import join_where_dealt
from contrail.sources.tables import read_table, read_weather

TOLERANCE_SECONDS = 3 * 3600
# Width of the join buckets. Equal to the tolerance, an observation's interval
# (at most twice the tolerance long) touches at most three buckets.
BUCKET_SECONDS = 3 * 3600

DATASET_COLUMNS = (
    ["flight_id"]
    + FLIGHT_SOURCE_COLUMNS
    + ["archive"]
    + [ORIGIN_PREFIX + m for m in MEASURES]
    + [DEST_PREFIX + m for m in MEASURES]
    + LABELS
)


def labelled_dataset(flights: DataFrame, weather: DataFrame, clip: bool = False) -> DataFrame:
    """Flights (one row per flight_id) with 2 x 17 weather columns and the three labels."""
    return labelled_from_observations(flights, current_observations(weather), clip)


def labelled_from_observations(
    flights: DataFrame, observations: DataFrame, clip: bool = False, ends: tuple[str, ...] = ("origin", "dest"),
    measures: tuple[str, ...] = tuple(MEASURES),
) -> DataFrame:
    """As ``labelled_dataset``, from weather already reduced to one row per airport and hour.

    ``ends`` limits the weather match to the ends a report reads. The match
    keeps exactly one row per flight, so leaving an end out changes no other
    column; it only saves its join. ``measures`` names the weather columns
    (``time`` adds that of the chosen observation), and flight columns that
    ``flights`` lacks are left out. Flights move once, to be :func:`dealt_by_day`
    if they are not yet, and meet the weather of both ends there.
    """
    df = (flights if "_day" in flights.columns else dealt_by_day(flights)).withColumns(schedule_columns())
    intervals = weather_intervals(observations)
    columns = ["flight_id", *[c for c in [*FLIGHT_SOURCE_COLUMNS, "archive"] if c in flights.columns]]
    for end, key, probe, prefix in (("origin", "Origin", "dep_ts", ORIGIN_PREFIX), ("dest", "Dest", "arr_ts", DEST_PREFIX)):
        if end in ends:
            df = join_intervals(df, intervals, key, probe, "airport", {m: prefix + m for m in measures}, BUCKET_SECONDS)
            columns += [prefix + m for m in measures]
    return df.withColumns(label_columns(clip)).select(*columns, *LABELS)


def weather_intervals(observations: DataFrame) -> DataFrame:
    """Each observation with the interval of probe times it is nearest to (within the tolerance)."""
    obs = conform_measures(observations, "")
    return intervals_by_day(ownership_intervals(obs, "airport", "time", TOLERANCE_SECONDS, BUCKET_SECONDS), BUCKET_SECONDS)


def dealt_by_day(flights: DataFrame) -> DataFrame:
    """The flights dealt out by ``_day``, their date in days since 1970.

    Both ends of a flight are matched on its date, so one shuffle serves for the
    weather of either. Flights without a valid date match none and are dealt out by id.
    """
    join_where_dealt(flights.sparkSession)
    undated = -1_000_000 - F.pmod(F.xxhash64("flight_id"), F.lit(10_000))
    day = F.coalesce(F.datediff(iso_date(F.col("FlightDate")), F.lit("1970-01-01")).cast("long"), undated)
    return flights.withColumn("_day", day).repartition("_day")


def landed_flights(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Landed flights :func:`dealt_by_day`, one row per flight_id, with all columns or flight_id and ``columns``.

    Landed repeats are exact copies and share their day, so they are dropped
    without a shuffle of their own. ``columns`` must hold FlightDate.
    """
    flights = read_table(spark, root, "flights")
    return dealt_by_day(flights.select("flight_id", *columns) if columns else flights).distinct()


def build_labelled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The 75-column labelled dataset over the landed flights and weather under ``root``."""
    return labelled_from_observations(landed_flights(spark, root), current_observations(read_weather(spark, root)))


#: Flight columns that the weather match and the labels read.
MATCH_COLUMNS = ("FlightDate", "CRSDepTime", "CRSArrTime", "Origin", "Dest", "Cancelled", "ArrDelay", "ArrDel15")


def labelled_columns(
    spark: SparkSession, root: str, columns: tuple[str, ...], measures: tuple[str, ...], ends: tuple[str, ...] = ("origin", "dest")
) -> DataFrame:
    """The labelled dataset with only the flight ``columns`` and weather ``measures`` that a report reads.

    Rows are deduplicated and matched before a report selects its columns, so
    the scans can only be narrowed here.
    """
    flights = landed_flights(spark, root, *dict.fromkeys([*MATCH_COLUMNS, *columns]))
    observations = current_observations(read_weather(spark, root, *measures))
    return labelled_from_observations(flights, observations, ends=ends, measures=measures)
