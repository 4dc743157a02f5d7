"""CSV export that reads back to the same rows: nulls, empty text, commas, quotes, newlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Nulls are written as \N so that they stay distinct from empty text on read.
WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-first CSV files (no index column); fields with commas are quoted."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``export_csv`` back with the original column types."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
