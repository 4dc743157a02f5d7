"""An upserted weather store: one current observation per airport and hour.

The store is Parquet partitioned by the month of the observation time. A merge
reduces its batch to the latest fetch of each hour and adds it to the months it
touches; readers reduce the rows of all merges in the same way. Stored rows are
never rewritten, so a merge that stops part-way loses none. The reduction is a
maximum by ``fetched_at`` over identical ties: any batch order, and any replay,
give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.weather import current_observations
from contrail.schemas import MEASURES, WEATHER
from contrail.session import cut_lineage
from contrail.sources.archives import read_parquet_or_empty

STORE = T.StructType(WEATHER.fields + [T.StructField("obs_month", T.StringType())])
STORE_COLUMNS = ["airport", "time", *MEASURES, "fetched_at"]


def merge_weather(spark: SparkSession, pulls: DataFrame, store: str) -> None:
    """Upsert one batch of landed weather pulls into ``store``."""
    batch = current_observations(pulls).select(*STORE_COLUMNS)
    batch = batch.withColumn("obs_month", F.date_format("time", "yyyy-MM"))
    batch.hint("rebalance", "obs_month").write.mode("append").partitionBy("obs_month").parquet(store)


def weather_store_rows(spark: SparkSession, store: str) -> DataFrame:
    """The current observation of every stored airport and hour."""
    return current_observations(read_parquet_or_empty(spark, store, STORE)).select(*STORE_COLUMNS)


BATCH_LOG = T.StructType([T.StructField("fetched_on", T.DateType())])


def apply_new_batches(spark: SparkSession, pulls: DataFrame, store: str) -> None:
    """Merge the days of ``fetched_at`` that ``store`` has not recorded, then record them.

    The record follows the merge, and merging a batch twice changes nothing, so
    a run that stops part-way is simply repeated.
    """
    dated = pulls.withColumn("fetched_on", F.to_date("fetched_at"))
    done = cut_lineage(read_parquet_or_empty(spark, f"{store}/batches", BATCH_LOG))
    new = dated.join(done, "fetched_on", "left_anti")
    days = cut_lineage(new.select("fetched_on").distinct())
    merge_weather(spark, new.drop("fetched_on"), f"{store}/observations")
    days.coalesce(1).write.mode("append").parquet(f"{store}/batches")
