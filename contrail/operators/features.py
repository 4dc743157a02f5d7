"""Per-flight feature columns and the 61-column training feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.calendar import is_weekend, iso_weekday, time_block
from contrail.functions.clocks import clipped, hhmm_number, iso_date
from contrail.functions.weather import SERVING, TRAINING, weather_feature_columns
from contrail.schemas import (
    CATEGORICAL_FEATURES,
    DEST_PREFIX,
    FEATURE_ORDER,
    LABELS,
    NUMERIC_FEATURES,
    ORIGIN_PREFIX,
)
from contrail.session import broadcast_if_small

# A holiday calendar holds a few dozen dates a year; far below this bound.
MAX_CALENDAR_DAYS = 200_000


def clock_columns() -> dict:
    """dep_hour, dep_minute and arr_hour from the HHMM clocks, clipped; null stays null."""
    dep = hhmm_number(F.col("CRSDepTime"))
    arr = hhmm_number(F.col("CRSArrTime"))
    return {
        "dep_hour": clipped(F.floor(dep / 100), 0, 23).cast("int"),
        "dep_minute": clipped(F.pmod(dep, F.lit(100)), 0, 59).cast("int"),
        "arr_hour": clipped(F.floor(arr / 100), 0, 23).cast("int"),
    }


def calendar_columns() -> dict:
    """Training calendar parts (from the source columns) and scoring ones (from the date)."""
    day = iso_date(F.col("FlightDate"))
    weekday = iso_weekday(day)
    return {
        "is_weekend": F.when(F.col("DayOfWeek").isin(6, 7), 1).otherwise(0).cast("int"),
        "date_month": F.month(day).cast("int"),
        "date_quarter": F.quarter(day).cast("int"),
        "date_day": F.dayofmonth(day).cast("int"),
        "date_weekday": weekday,
        "date_is_weekend": is_weekend(weekday),
    }


def holiday_windows(holidays: DataFrame, days: int = 1) -> DataFrame:
    """One row per date within ``days`` of a holiday: (day, in_training, in_serving) as 0/1."""
    spread = holidays.select(
        F.col("profile"),
        F.explode(F.sequence(F.date_sub("holiday", days), F.date_add("holiday", days))).alias("day"),
    )
    per_day = spread.groupBy("day").agg(
        F.max((F.col("profile") == TRAINING).cast("int")).alias("in_training"),
        F.max((F.col("profile") == SERVING).cast("int")).alias("in_serving"),
    )
    return broadcast_if_small(per_day, MAX_CALENDAR_DAYS)


def flag_holidays(flights: DataFrame, holidays: DataFrame, days: int = 1) -> DataFrame:
    """Add is_holiday (training calendar) and is_holiday_serving; one output row per input row."""
    windows = holiday_windows(holidays, days)
    keyed = flights.withColumn("_day", iso_date(F.col("FlightDate")))
    joined = keyed.join(windows, keyed["_day"] == windows["day"], "left")
    return joined.withColumns(
        {
            "is_holiday": F.coalesce(F.col("in_training"), F.lit(0)).cast("int"),
            "is_holiday_serving": F.coalesce(F.col("in_serving"), F.lit(0)).cast("int"),
        }
    ).drop("_day", "day", "in_training", "in_serving")


def weather_features(df: DataFrame, prefix: str = "") -> DataFrame:
    """Derived weather features under both profiles (serving ones suffixed ``_serving``)."""
    training = weather_feature_columns(prefix, TRAINING)
    serving = weather_feature_columns(prefix, SERVING)
    extra = {
        f"{prefix}total_precip_serving": serving[prefix + "total_precip"],
        f"{prefix}low_ceiling_serving": serving[prefix + "low_ceiling"],
        f"{prefix}low_vis_serving": serving[prefix + "low_vis"],
    }
    return df.withColumns({**training, **extra})


def training_features(dataset: DataFrame, holidays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The training feature table: flight_id, 57 numeric and 4 categorical features, labels, and columns to ``keep``.

    Features are chosen from an allow-list, so an extra input column can never
    become a feature. Leakage columns (actual times, delays, causes) are not
    selected.
    """
    df = dataset.withColumns(clock_columns()).withColumns(calendar_columns())
    df = df.withColumn("time_block", time_block(F.col("dep_hour"), TRAINING))
    for prefix in (ORIGIN_PREFIX, DEST_PREFIX):
        df = df.withColumns(weather_feature_columns(prefix, TRAINING))
    df = flag_holidays(df, holidays.filter(F.col("profile") == TRAINING))
    numeric = [F.col(c) for c in NUMERIC_FEATURES]
    return df.select("flight_id", *numeric, *[F.col(c) for c in CATEGORICAL_FEATURES], *LABELS, *keep)


def null_profile(features: DataFrame) -> DataFrame:
    """Nulls (or NaN) per feature, plus a ``__total__`` row; one pass over the table."""
    counts = []
    for c in FEATURE_ORDER:
        col = F.col(c)
        missing = col.isNull()
        if c not in CATEGORICAL_FEATURES:
            missing = missing | F.isnan(col.cast("double"))
        counts.append(F.count_if(missing).alias(c))
    wide = features.agg(*counts)
    total = " + ".join(f"`{c}`" for c in FEATURE_ORDER)
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEATURE_ORDER)
    n = len(FEATURE_ORDER) + 1
    return wide.select(F.expr(f"stack({n}, {pairs}, '__total__', {total}) as (column, nulls)"))
