"""Coverage and validation audits of landed flights against the lookups and the weather store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.clocks import clock_minutes, iso_date
from contrail.session import broadcast_if_small

# Lookup tables (airports, carriers, manifest rows) are far below this bound.
MAX_LOOKUP_ROWS = 200_000

VALIDATION_CHECKS = [
    "bad_date",
    "bad_departure_clock",
    "bad_arrival_clock",
    "unknown_origin",
    "unknown_dest",
    "unknown_carrier",
    "same_airport",
]


def airport_universe(flights: DataFrame) -> DataFrame:
    """Distinct non-null codes used as Origin or Dest (exact text)."""
    codes = flights.select(F.explode(F.array("Origin", "Dest")).alias("airport"))
    return codes.filter(F.col("airport").isNotNull()).distinct()


def airport_flight_counts(flights: DataFrame) -> DataFrame:
    """Flights touching each airport; a flight from X to X counts once.

    Partial aggregation on the map side keeps a hub airport from becoming one
    large shuffle partition.
    """
    codes = flights.select(F.explode(F.array_distinct(F.array("Origin", "Dest"))).alias("airport"))
    return codes.filter(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_flights")
    )


def manifest_for_year(manifest: DataFrame, year: int) -> DataFrame:
    """The manifest's (airport, status) rows for ``year``, size-checked for broadcast."""
    m = manifest.filter(F.col("year") == year).select(
        F.col("airport").alias("_m_airport"), F.col("status").alias("_status")
    ).dropDuplicates(["_m_airport"])
    return broadcast_if_small(m, MAX_LOOKUP_ROWS)


def weather_coverage_audit(flights: DataFrame, manifest: DataFrame, year: int) -> DataFrame:
    """Airports whose weather file for ``year`` is missing or empty, with flights touching each."""
    counts = airport_flight_counts(flights)
    m = manifest_for_year(manifest, year)
    joined = counts.join(m, counts["airport"] == m["_m_airport"], "left")
    reason = F.when(F.col("_m_airport").isNull(), F.lit("no file")).when(
        F.col("_status") == "empty", F.lit("empty (skipped)")
    )
    return joined.select("airport", reason.alias("reason"), F.col("n_flights").alias("flights")).filter(
        F.col("reason").isNotNull()
    )


def plan_weather_pulls(flights: DataFrame, airports: DataFrame, manifest: DataFrame, year: int) -> DataFrame:
    """Per airport used by flights: fetch a year of weather, use the stored one, or skip (no coordinates)."""
    counts = airport_flight_counts(flights)
    known = broadcast_if_small(airports.select(F.col("iata").alias("_iata")).distinct(), MAX_LOOKUP_ROWS)
    m = manifest_for_year(manifest, year)
    joined = counts.join(known, counts["airport"] == known["_iata"], "left").join(
        m, counts["airport"] == m["_m_airport"], "left"
    )
    action = (
        F.when(F.col("_iata").isNull(), F.lit("no coordinates"))
        .when(F.col("_status") == "stored", F.lit("cached"))
        .otherwise(F.lit("fetch"))
    )
    return joined.select("airport", F.lit(year).cast("int").alias("year"), action.alias("action"), "n_flights")


def _lookup(df: DataFrame, col: str, alias: str) -> DataFrame:
    return broadcast_if_small(df.select(F.col(col).alias(alias)).distinct(), MAX_LOOKUP_ROWS)


def validation_failures(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per (flight_id, check) that the flight fails."""
    ap_o = _lookup(airports, "iata", "_o")
    ap_d = _lookup(airports, "iata", "_d")
    cr = _lookup(carriers, "code", "_c")
    df = (
        flights.join(ap_o, flights["Origin"] == ap_o["_o"], "left")
        .join(ap_d, flights["Dest"] == ap_d["_d"], "left")
        .join(cr, flights["Reporting_Airline"] == cr["_c"], "left")
    )
    checks: dict[str, Column] = {
        "bad_date": iso_date(F.col("FlightDate")).isNull(),
        "bad_departure_clock": clock_minutes(F.col("CRSDepTime")).isNull(),
        "bad_arrival_clock": clock_minutes(F.col("CRSArrTime")).isNull(),
        "unknown_origin": F.col("_o").isNull(),
        "unknown_dest": F.col("_d").isNull(),
        "unknown_carrier": F.col("_c").isNull(),
        "same_airport": F.coalesce(F.col("Origin") == F.col("Dest"), F.lit(False)),
    }
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return df.select("flight_id", F.explode(failed).alias("check"))


def failure_counts(failures: DataFrame) -> DataFrame:
    """Flights failing each check; all checks present, zero included."""
    spark = failures.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in VALIDATION_CHECKS])).alias("check"))
    counts = failures.groupBy("check").agg(F.count(F.lit(1)).alias("_n"))
    joined = names.join(counts, "check", "left")
    return joined.select("check", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("flights"))
