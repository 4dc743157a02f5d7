"""Jobs over the labelled dataset: the build, its reports and per-flight features.

Each job takes a session and the folder holding the landed tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.calendar import time_block
from contrail.functions.weather import SERVING, TRAINING
from contrail.operators import features as feat
from contrail.operators import reports
from contrail.operators.asof import asof_nearest
from contrail.operators.labels import label_columns, operated
from contrail.operators.schedule import schedule_columns
from contrail.operators.weather import conform_measures, current_observations
from contrail.plans.dataset import BUCKET_SECONDS, TOLERANCE_SECONDS, labelled_columns
from contrail.schemas import MEASURES, ORIGIN_PREFIX
from contrail.sources.tables import read_flights, read_table, read_weather


def labelled_flights(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct flights with their labels (no weather), with ``columns`` kept besides."""
    return read_flights(spark, root, "Cancelled", "ArrDel15", "ArrDelay", *columns).withColumns(label_columns())


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the labelled dataset; it reads no weather column, so no weather is matched."""
    cols = ("Reporting_Airline", "Origin", "Dest", "FlightDate")
    return reports.dataset_summary(labelled_flights(spark, root, *cols))


def weather_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled flights with a known temperature at the origin and at the destination."""
    return reports.weather_match_rate(labelled_columns(spark, root, (), ("temperature_2m",)))


def build_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per source Month: flights, cancellations, delays, their shares and the weather match shares."""
    return reports.report_by_month(labelled_columns(spark, root, ("Month",), ("temperature_2m",)))


def airport_disruption_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per origin airport and month: flights, cancellation and delay rates, known origin weather share."""
    return reports.airport_disruption_rates(labelled_columns(spark, root, ("Month",), ("temperature_2m",), ends=("origin",)))


def carrier_disruption_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and month: flights, cancellation and delay rates, mean arrival delay, carrier name."""
    flights = labelled_flights(spark, root, "Reporting_Airline", "Month")
    return reports.carrier_disruption_rates(flights, read_table(spark, root, "carriers"))


def cohort_rates(spark: SparkSession, root: str) -> DataFrame:
    """Label rates per model population: cancellations over all flights, delays over operated flights."""
    return reports.cohort_rates(labelled_flights(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Route and flight-number variety and the 95th percentile of arrival delay, from sketches."""
    cols = ("Origin", "Dest", "Reporting_Airline", "Flight_Number_Reporting_Airline")
    return reports.approx_summary(labelled_flights(spark, root, *cols))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How well departure delay predicts arrival delay on operated flights: MAE, RMSE, R squared."""
    return reports.departure_delay_metrics(labelled_flights(spark, root, "DepDelay"))


def segment_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE of departure delay as a predictor, for late (> 0 min) and not-late arrivals."""
    return reports.departure_delay_segments(labelled_flights(spark, root, "DepDelay"))


def weather_disruption_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation and delay rates by time block, known origin weather and adverse weather."""
    ds = labelled_columns(spark, root, (), ("temperature_2m", "weather_code"), ends=("origin",)).withColumns(feat.clock_columns())
    ds = ds.withColumn("time_block", time_block(F.col("dep_hour"), TRAINING))
    ds = ds.withColumn("weather_known", F.col(ORIGIN_PREFIX + "temperature_2m").isNotNull())
    ds = ds.withColumn(
        "adverse_wx", F.when(F.col(ORIGIN_PREFIX + "weather_code") >= 50, 1).otherwise(0).cast("int")
    )
    return ds.groupBy("time_block", "weather_known", "adverse_wx").agg(
        *reports.disruption_rates()
    )


def disruption_cause_report(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and reported cause: cancellations, delays, minutes, and how often the weather was adverse."""
    columns = ("Reporting_Airline", "CancellationCode", *[minutes for _, _, minutes in reports.CAUSES])
    return reports.disruption_causes(labelled_columns(spark, root, columns, ("weather_code",)))


def scheduled_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled departure and arrival instants of each flight (null when a part is invalid)."""
    flights = read_flights(spark, root, "FlightDate", "CRSDepTime", "CRSArrTime")
    return flights.withColumns(schedule_columns()).select("flight_id", "dep_ts", "arr_ts")


def asof_origin_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with the origin observation nearest its scheduled departure (within 3 h)."""
    flights = read_flights(spark, root, "Origin", "FlightDate", "CRSDepTime", "CRSArrTime").withColumns(
        schedule_columns()
    )
    obs = current_observations(read_weather(spark, root)).withColumnRenamed("time", "obs_time")
    joined = asof_nearest(
        flights.select("flight_id", F.col("Origin").alias("airport"), F.col("dep_ts").alias("probe_time")),
        obs,
        left_key="airport",
        probe="probe_time",
        right_key="airport",
        right_time="obs_time",
        payload=MEASURES,
        tolerance_seconds=TOLERANCE_SECONDS,
        bucket_seconds=BUCKET_SECONDS,
    )
    return joined.select("flight_id", "airport", "probe_time", "obs_time", *MEASURES)


def conform_weather_columns(spark: SparkSession, root: str) -> DataFrame:
    """Current weather observations in the dataset layout, prefixed for the origin end."""
    obs = current_observations(read_weather(spark, root))
    return conform_measures(obs, ORIGIN_PREFIX)


def derive_labels(spark: SparkSession, root: str) -> DataFrame:
    """The three training labels of each flight."""
    return labelled_flights(spark, root).select(
        "flight_id", "target_cancelled", "target_delayed", "target_delay_minutes"
    )


def operated_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Flights that operated (not cancelled), with their delay labels."""
    return operated(labelled_flights(spark, root)).select("flight_id", "target_delayed", "target_delay_minutes")


def clock_features(spark: SparkSession, root: str) -> DataFrame:
    """Departure hour and minute and arrival hour from the HHMM schedule clocks."""
    return read_flights(spark, root, "CRSDepTime", "CRSArrTime").withColumns(feat.clock_columns()).select(
        "flight_id", "dep_hour", "dep_minute", "arr_hour"
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts per flight: from the source columns (training) and from the date (scoring)."""
    flights = read_flights(spark, root, "Month", "Quarter", "DayofMonth", "DayOfWeek", "FlightDate")
    return flights.withColumns(feat.calendar_columns()).select(
        "flight_id", "Month", "Quarter", "DayofMonth", "DayOfWeek", "is_weekend",
        "date_month", "date_quarter", "date_day", "date_weekday", "date_is_weekend",
    )


def time_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Part of the day of each departure, under the training and the serving definitions."""
    df = read_flights(spark, root, "CRSDepTime", "CRSArrTime").withColumns(feat.clock_columns())
    return df.select(
        "flight_id",
        "dep_hour",
        time_block(F.col("dep_hour"), TRAINING).alias("time_block"),
        time_block(F.col("dep_hour"), SERVING).alias("time_block_serving"),
    )


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    """Derived origin weather features of each flight, both profiles."""
    return feat.weather_features(asof_origin_weather(spark, root)).select(
        "flight_id", "temp_dew_spread", "total_precip", "adverse_wx", "tstorm", "low_ceiling", "low_vis",
        "total_precip_serving", "low_ceiling_serving", "low_vis_serving",
    )


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Whether each flight departs within a day of a holiday, per calendar."""
    flagged = feat.flag_holidays(read_flights(spark, root, "FlightDate"), read_table(spark, root, "holidays"))
    return flagged.select("flight_id", "is_holiday", "is_holiday_serving")


def training_feature_table(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """flight_id, the 61 model features (57 numeric, 4 categorical), the three labels and flight columns to ``keep``."""
    columns = ("Reporting_Airline", "CRSElapsedTime", "Distance", "Month", "Quarter", "DayofMonth", "DayOfWeek")
    dataset = labelled_columns(spark, root, columns, tuple(MEASURES))
    return feat.training_features(dataset, read_table(spark, root, "holidays"), keep)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per training feature and in total."""
    return feat.null_profile(training_feature_table(spark, root))
