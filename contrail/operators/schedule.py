"""Scheduled departure and arrival instants from the landed date and HHMM clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clocks import at_minutes, clock_minutes, iso_date


def schedule_columns() -> dict:
    """``dep_ts`` and ``arr_ts`` on the flight's date, local clock, no zone conversion.

    2400 is midnight at the start of the next day. The arrival uses the
    departure date (no roll-over for overnight flights), which is how the
    labelled dataset has always been matched to weather.
    """
    day = iso_date(F.col("FlightDate"))
    return {
        "dep_ts": at_minutes(day, clock_minutes(F.col("CRSDepTime"))),
        "arr_ts": at_minutes(day, clock_minutes(F.col("CRSArrTime"))),
    }


def scheduled_timestamps(flights: DataFrame) -> DataFrame:
    """Add ``dep_ts`` and ``arr_ts``."""
    return flights.withColumns(schedule_columns())
