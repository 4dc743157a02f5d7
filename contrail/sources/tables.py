"""Readers of the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.schemas import TABLE_SCHEMAS
from contrail.session import keep_methods_compiled


def table_path(root: str, name: str) -> str:
    """Path of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema (no inference)."""
    keep_methods_compiled(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_weather(spark: SparkSession, root: str, *measures: str) -> DataFrame:
    """Landed weather pulls, optionally only some ``measures``; a column named ``visibilityl`` is read as ``visibility``."""
    keep_methods_compiled(spark)
    path, schema = table_path(root, "weather"), TABLE_SCHEMAS["weather"]
    stored = spark.read.parquet(path).columns
    if "visibilityl" in stored and "visibility" not in stored:
        names = {f.name: "visibilityl" if f.name == "visibility" else f.name for f in schema.fields}
        landed = T.StructType([T.StructField(names[f.name], f.dataType, f.nullable) for f in schema.fields])
        weather = spark.read.schema(landed).parquet(path).withColumnRenamed("visibilityl", "visibility")
    else:
        weather = spark.read.schema(schema).parquet(path)
    return weather.select("airport", "time", *measures, "fetched_at") if measures else weather


def read_flights(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Landed flights, one row per flight_id, optionally only ``columns`` (flight_id is always kept).

    Landed repeats are exact copies, so a hash-based ``distinct`` over any
    projection that includes flight_id leaves one row per flight. Projecting
    first keeps the deduplicating shuffle as narrow as the job needs.
    """
    flights = read_table(spark, root, "flights")
    if columns:
        flights = flights.select("flight_id", *[c for c in columns if c != "flight_id"])
    return flights.distinct()
