"""From raw documents to sharded training data: toxicity, near copies, benchmark passages, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import drop_contaminated
from contrail.llm.mixing import mix_sources
from contrail.llm.sharding import assign_shards
from contrail.llm.simhash import drop_near_copies
from contrail.llm.tables import read_columns, written
from contrail.llm.toxicity import drop_toxic

SEED = 17
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, read_columns(spark, root, "labels", "doc_id", "toxic"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_contaminated(docs, read_columns(spark, root, "benchmark", "item_id", "text"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, and those of small sources up to twice."""
    return mix_sources(docs).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every row of the mix with its shard and slot; a random order keeps repeated documents apart."""
    return assign_shards(docs, order=F.rand(SEED), keep=("text", "lang", "source", "n_chars"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each stage is written before the next one reads it."""
    docs = read_columns(spark, root, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
