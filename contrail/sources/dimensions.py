"""Airport and carrier lookups as one typed dimension keyed by (kind, code)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_rows(airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airports and carriers as (kind, code, lat, lon, tz, dot_id, name)."""
    a = airports.select(
        F.lit("airport").alias("kind"), F.col("iata").alias("code"), "lat", "lon", "tz",
        F.lit(None).cast("bigint").alias("dot_id"), F.col("city").alias("name"),
    )
    c = carriers.select(
        F.lit("carrier").alias("kind"), "code", F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("string").alias("tz"), "dot_id", "name",
    )
    return a.unionByName(c)
