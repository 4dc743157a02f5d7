"""Training labels and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_columns(clip: bool = False) -> dict:
    """The three labels from the source flags.

    ``target_delayed`` is the landed 15-minute flag, not recomputed from the
    delay; nulls count as 0, so cancelled and diverted flights without an
    arrival delay are "not delayed, 0 minutes". With ``clip`` negative
    minutes become 0 (the log-minutes variant).
    """
    minutes = F.coalesce(F.col("ArrDelay"), F.lit(0.0))
    if clip:
        minutes = F.greatest(minutes, F.lit(0.0))
    return {
        "target_cancelled": F.coalesce(F.col("Cancelled"), F.lit(0.0)).cast("int"),
        "target_delayed": F.coalesce(F.col("ArrDel15"), F.lit(0.0)).cast("int"),
        "target_delay_minutes": minutes.cast("double"),
    }


def derive_labels(flights: DataFrame, clip: bool = False) -> DataFrame:
    """Add the three labels."""
    return flights.withColumns(label_columns(clip))


def operated(df: DataFrame) -> DataFrame:
    """Flights that operated (not cancelled): the delay models' population."""
    return df.filter(F.col("target_cancelled") == 0)
