"""Calendar parts, time-of-day blocks and holiday windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.weather import SERVING, TRAINING

# Parts of the day per profile: (first hour, last hour, label).
TIME_BLOCKS = {
    TRAINING: [
        (0, 5, "redeye"),
        (6, 11, "morning"),
        (12, 17, "afternoon"),
        (18, 20, "evening"),
        (21, 23, "night"),
    ],
    SERVING: [
        (0, 5, "early_morning"),
        (6, 8, "morning"),
        (9, 11, "late_morning"),
        (12, 14, "afternoon"),
        (15, 17, "late_afternoon"),
        (18, 20, "evening"),
        (21, 23, "night"),
    ],
}


def time_block(hour: Column, profile: str = TRAINING) -> Column:
    """Label of the part of the day holding ``hour``; null for a null or out-of-range hour."""
    expr = None
    for first, last, label in TIME_BLOCKS[profile]:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def iso_weekday(day: Column) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(day) + 1).cast("int")


def is_weekend(weekday: Column) -> Column:
    """1 for Saturday or Sunday (ISO 6 or 7), 0 otherwise, null for a null day."""
    return F.when(weekday.isNotNull(), F.when(weekday.isin(6, 7), 1).otherwise(0)).cast("int")
