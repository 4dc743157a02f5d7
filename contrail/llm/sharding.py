"""Shards of nearly equal size that keep groups of equal texts together.

Longest-processing-time scheduling: groups go, largest first, to the shard with
the least load so far. Only groups that are large against a shard are scheduled
one by one; their number is bounded by the total over their least size. The
rest is scheduled in bundles that a hash fills. Bundles come in halving sizes,
so the last ones even out what the first ones leave.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_columns, written

SHARDS = 8
#: A group is scheduled alone from this part of all bytes on, so at most this many are.
LARGE_GROUP_PART = 4096
BUNDLE_LEVELS, BUNDLES_PER_LEVEL = 12, 512
SLOT_BLOCKS = 1024


def schedule_longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each item, largest first to the least loaded (ties: the lower number)."""
    loads = [(0, k) for k in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[item] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, order: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs(doc_id, text)``.

    size is the text's UTF-8 bytes plus one, and shards hold nearly equal sums
    of it (law ``bytes``). Equal texts share a shard; a null text counts as an
    empty one. Slots number a shard's rows from 0 without gaps. grown_shard is
    always null, because this law moves rows freely when shards are added. The
    columns that ``keep`` names follow. Slots run in the order of ``order``,
    numbers from 0 to 1, and by default in an order that keeps equal ids together.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    known = ["doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")]
    rows = written(docs.select(*known), "shard_rows")
    level = F.least(F.length(F.regexp_extract(F.lpad(F.bin("group"), 64, "0"), "0*$", 0)), F.lit(BUNDLE_LEVELS - 1))
    bundle = level * BUNDLES_PER_LEVEL + F.pmod(F.xxhash64("group"), F.lit(BUNDLES_PER_LEVEL))
    groups = written(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * LARGE_GROUP_PART > total
    items = groups.groupBy(F.when(large, F.col("group")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    placed = schedule_longest_first({r["item"]: r["size"] for r in items.collect()}, shards)  # large groups and bundles: bounded
    table = docs.sparkSession.createDataFrame(list(placed.items()), "item long, shard int")
    alone = table.select(F.col("item").alias("group"), F.col("shard").alias("own_shard"))
    if keep:  # texts are not written along with the first table
        rows = docs.select(*known, F.struct(*keep).alias("kept"))
    rows = rows.withColumn("item", bundle).join(F.broadcast(table), "item", "left").join(F.broadcast(alone), "group", "left")
    rows = rows.withColumn("order", F.lit(None).cast("double") if order is None else order)
    block = F.coalesce(F.floor(F.col("order") * SLOT_BLOCKS), F.pmod(F.xxhash64("doc_id", "group"), F.lit(SLOT_BLOCKS)))
    rows = rows.select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"), block.alias("block"), "order", *(["kept"] if keep else []))
    rows = written(rows, "sharded_rows")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "doc_id", "text_crc32", "size"))
    slots = rows.withColumn("place", place).join(F.broadcast(blocks), ["shard", "block"])  # shards x SLOT_BLOCKS rows
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        *[F.col("kept")[c].alias(c) for c in keep],
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot for every document."""
    return assign_shards(read_columns(spark, root, "documents", "doc_id", "text"))
