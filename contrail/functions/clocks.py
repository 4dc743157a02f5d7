"""Column expressions for dates and HHMM schedule clocks.

All parsing is strict and null-safe: malformed text gives null rather than an
error, so one bad row never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def iso_date(col: Column) -> Column:
    """A date when the text is exactly yyyy-mm-dd and a real calendar date, else null."""
    text = col.cast("string")
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def hhmm_number(col: Column) -> Column:
    """The clock as an integer when its trimmed text is one to four digits, else null."""
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(r"^[0-9]{1,4}$"), text.cast("int"))


def clock_minutes(col: Column) -> Column:
    """Minutes after midnight of a valid HHMM clock; 2400 is 1440; else null."""
    v = hhmm_number(col)
    hour = F.floor(v / 100)
    minute = F.pmod(v, F.lit(100))
    valid = (v == 2400) | ((hour <= 23) & (minute <= 59))
    return F.when(valid, (hour * 60 + minute).cast("int"))


def at_minutes(day: Column, minutes: Column) -> Column:
    """The timestamp ``minutes`` after the start of ``day`` (no zone conversion)."""
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def seconds_since_epoch(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), ts)


def clipped(col: Column, low: int, high: int) -> Column:
    """``col`` clipped into [low, high]; null stays null (``least`` alone would not)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(low)), F.lit(high)))
