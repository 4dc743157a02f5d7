"""Reading inputs and writing intermediate tables that outlive lost executors."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import fresh_dir
from contrail.sources.tables import table_path


def read_columns(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    This cuts the lineage like a checkpoint, is compressed by column, and gives
    the optimiser the true size for its choice of joins. The table goes when
    the session's file systems close.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def first_by_hash(rows: DataFrame, key: Column, most: int, *ties: str) -> DataFrame:
    """The ``most`` rows with the smallest ``key``, a 64-bit hash, in its order.

    A bound on the hash lets about twice as many rows out of all tasks together,
    so what is sorted does not grow with the number of tasks.
    """
    n = rows.count()
    if n > 2 * most:
        rows = rows.filter(key < F.lit(-(1 << 63) + (1 << 64) * 2 * most // n))
    return rows.orderBy(key, *ties).limit(most)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    It does so when the driver's JVM collects garbage, which it otherwise only
    forces every half hour. Events of the last query hold it for a moment.
    """
    time.sleep(1)
    spark.sparkContext._jvm.System.gc()
