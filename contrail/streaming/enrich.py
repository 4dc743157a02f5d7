"""Continuous labelling of landed flight archives with Structured Streaming.

Archives arrive as files; each micro-batch is deduplicated, matched to the
nearest weather at both ends (a static, pre-reduced table) and labelled. A
batch is written to its own ``batch_id`` folder with overwrite, so replaying
a batch after a failure rewrites the same rows; flights already stored by
earlier batches are dropped with an anti join that reads only the batch's
months (batches are stored by Year and Month). The checkpoint records which
files were consumed, so a restart neither loses nor repeats archives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.dataset import DATASET_COLUMNS, labelled_from_observations
from contrail.schemas import LANDED_FLIGHTS


def stored_keys(spark: SparkSession, table: str, key: str, before_batch: int, months: list | None = None) -> DataFrame:
    """Keys already written by batches earlier than ``before_batch`` (none if the table is new).

    With ``months`` ((Year, Month) pairs) only those partitions are read.
    """
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], f"{key} bigint")
    stored = stored.filter(F.col("batch_id") < before_batch)
    if months is not None:
        cond = F.lit(False)
        for y, m in months:
            cond = cond | ((F.col("Year") == y) & (F.col("Month") == m))
        stored = stored.filter(cond)
    return stored.select(key)


def enrich_flight_stream(
    spark: SparkSession,
    landing: str,
    observations: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Process every archive file available in ``landing`` into ``table``, then stop."""
    stream = spark.readStream.schema(LANDED_FLIGHTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct()
        # A flight's copies share its Year and Month: earlier batches are read only in those partitions.
        months = [(r["Year"], r["Month"]) for r in rows.select("Year", "Month").distinct().collect()]
        fresh = rows.join(stored_keys(spark, table, "flight_id", batch_id, months), "flight_id", "left_anti")
        labelled = labelled_from_observations(fresh, observations)
        labelled.write.mode("overwrite").partitionBy("Year", "Month").parquet(f"{table}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    """The labelled rows written by the stream."""
    return spark.read.parquet(table).drop("batch_id").select(*DATASET_COLUMNS)
