"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_SIZE_CONF = "spark.sql.codegen.hugeMethodLimit"
#: The JVM interprets larger methods instead of compiling them.
COMPILED_METHOD_BYTES = 8_000
ALL_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets one under its warehouse folder. On a
    cluster that folder may lie on one machine, so there it must be named.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_contrail_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark split the code it generates for wide rows into methods that the JVM compiles.

    By default Spark puts a whole stage into one method, which for tables with
    dozens of columns is so large that it is interpreted for every row. A limit
    that the session sets itself is kept.
    """
    if spark.conf.get(METHOD_SIZE_CONF, None) is None:
        spark.conf.set(METHOD_SIZE_CONF, str(COMPILED_METHOD_BYTES))


def join_where_dealt(spark: SparkSession) -> None:
    """Let joins leave rows where they are when these are dealt out by only some of the join's keys.

    By default Spark shuffles such rows again. A setting of the session itself is kept.
    """
    if spark.conf.get(ALL_KEYS_CONF, None) is None:
        spark.conf.set(ALL_KEYS_CONF, "false")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared root."""
    return f"{shared_root(spark)}/contrail/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read back.

    For tables that a job reads many times: it is stored by column and survives
    lost executors. The table goes when the session's file systems close.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so pass a stored table, not
    one that is costly to compute. Beyond the bound the frame is returned
    unchanged and Spark keeps a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
