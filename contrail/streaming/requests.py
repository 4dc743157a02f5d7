"""Validating and scoring request streams with Structured Streaming.

Requests arrive as files, possibly late and possibly twice. Each micro-batch
is deduplicated on request_id, including against requests stored by earlier
batches, and judged against the date of its own ``received_at``, so delivery
order never changes a verdict. Every batch writes to its own ``batch_id``
folder with overwrite (a replay rewrites the same rows), and the checkpoint
makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import requests as req
from contrail.operators.bundle import Bundle
from contrail.plans.requests import forecast_hours_of
from contrail.plans.scoring import score_requests
from contrail.schemas import REQUESTS


def _run(spark: SparkSession, landing: str, checkpoint: str, write_batch, files_per_batch: int) -> StreamingQuery:
    stream = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _new_requests(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Requests of the batch not seen before; their ids are recorded by day of receipt.

    A repeated delivery is an exact copy, so it shares ``received_at`` and its
    day: earlier batches are read only for the days the batch touches.
    """
    rows = batch.dropDuplicates(["request_id"]).withColumn("received_day", F.to_date("received_at"))
    days = [r[0] for r in rows.select("received_day").distinct().collect()]
    seen = read_seen(spark, out, batch_id, days)
    fresh = rows.join(seen, "request_id", "left_anti")
    fresh.select("request_id", "received_day").write.mode("overwrite").partitionBy("received_day").parquet(
        f"{out}/seen/batch_id={batch_id}"
    )
    return fresh.drop("received_day")


def read_seen(spark: SparkSession, out: str, before_batch: int, days: list) -> DataFrame:
    """Request ids stored by earlier batches on the given days of receipt."""
    try:
        seen = spark.read.parquet(f"{out}/seen")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "request_id bigint")
    return seen.filter((F.col("batch_id") < before_batch) & F.col("received_day").isin(days)).select("request_id")


def validate_request_stream(
    spark: SparkSession, landing: str, airports: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Judge every request file in ``landing``; accepted and quarantined requests go to ``out``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_requests(spark, batch, out, batch_id)
        judged = req.validate_requests(req.normalize_requests(fresh), airports).select(
            "request_id", "received_at", "origin", "dest", "dep_date", "dep_minute", "error"
        )
        judged.filter(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
        judged.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return _run(spark, landing, checkpoint, write_batch, files_per_batch)


def read_validated(spark: SparkSession, out: str) -> DataFrame:
    """Accepted and quarantined requests written by the stream."""
    accepted = spark.read.parquet(f"{out}/accepted").drop("batch_id")
    rejected = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    return accepted.unionByName(rejected)


def score_request_stream(
    spark: SparkSession,
    landing: str,
    tables: dict[str, DataFrame],
    bundle: Bundle,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Score every request file in ``landing`` with ``bundle``; results and rejects go to ``out``.

    ``tables`` holds the static inputs: airports, forecast_payloads, holidays.
    The forecasts are parsed once for all batches.
    """
    hours = forecast_hours_of(tables["forecast_payloads"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_requests(spark, batch, out, batch_id)
        judged = req.validate_requests(req.normalize_requests(fresh), tables["airports"])
        judged.filter(F.col("error").isNotNull()).select("request_id", "received_at", "error").write.mode(
            "overwrite"
        ).parquet(f"{out}/rejects/batch_id={batch_id}")
        scored = score_requests(fresh, tables["airports"], hours, tables["holidays"], bundle)
        scored.write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")

    return _run(spark, landing, checkpoint, write_batch, files_per_batch)


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    """Scored requests written by the stream."""
    return spark.read.parquet(f"{out}/results").drop("batch_id")
