"""A prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are first collapsed to distinct sequences of turns with a weight
and a list of the conversations that are exactly that sequence. Sequences that
go on in another one are set aside by an anti-join; what remains are the leaves.
Every opening of a sequence is a node, known by a digest of its turns, and its
figures are sums over the weighted sequences. No text is shuffled here, only
digests and sizes of turns.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import written

#: Conversation ids that one row of a list of ends may span.
BLOCK = 4096
_KEY_BYTES = 16


class PrefixTree(NamedTuple):
    """``nodes``: one row per opening; ``ends``: the conversations that end at a node, in blocks of ascending ids."""

    nodes: DataFrame
    ends: DataFrame


def turn(role: Column, text: Column) -> Column:
    """``key, size`` of a turn: a digest of role and text, and the text's UTF-8 bytes. Null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return F.struct(F.substring(digest, 1, _KEY_BYTES).alias("key"), F.octet_length(text).cast("long").alias("size"))


def _openings(turns: str) -> Column:
    """Each opening of a conversation, from the empty one: its digest, its last turn's size, and the size from there to the end."""
    kind = pa.list_(pa.struct([("key", pa.binary()), ("size", pa.int64()), ("rest", pa.int64())]))

    @F.arrow_udf("array<struct<key: binary, size: long, rest: long>>")
    def openings(conversations: pa.Array) -> pa.Array:
        out = []
        for conversation in conversations:
            key, steps = bytes(_KEY_BYTES), conversation.as_py() or []
            rest = sum(t["size"] for t in steps)
            path = [{"key": key, "size": 0, "rest": rest}]
            for t in steps:
                key = hashlib.blake2b(key + t["key"], digest_size=_KEY_BYTES).digest()
                path.append({"key": key, "size": t["size"], "rest": rest})
                rest -= t["size"]
            out.append(path)
        return pa.array(out, kind)

    return openings(turns)


def _node_totals(sequences: DataFrame, leaves: DataFrame) -> DataFrame:
    """Per opening: depth, conversations, smallest conversation, bytes of all their turns from here on, leaves, and the first leaf."""
    weighted = sequences.select("n", "conv_id", F.lit(None).cast("binary").alias("leaf"), F.posexplode("path").alias("depth", "at"))
    below = leaves.select(F.lit(0).cast("long").alias("n"), "conv_id", F.col("end").alias("leaf"), F.posexplode("path").alias("depth", "at"))
    return weighted.unionByName(below).groupBy(F.col("at.key").alias("key")).agg(
        F.max("depth").cast("long").alias("depth"),
        F.sum("n").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum(F.col("n") * F.col("at.rest")).alias("said"),
        F.count("leaf").alias("n_leaves"),
        F.min("leaf").alias("owner"),
    )


def prefix_tree(conversations: DataFrame) -> PrefixTree:
    """The openings that ``conversations(conv_id, turns)`` share; turns is an array of :func:`turn`.

    ``nodes`` has for each opening its key, depth, smallest conv_id, the
    parent's smallest conv_id, the number of conversations, children and leaves,
    and saved_tokens: the bytes in its subtree that are said again. ``ends`` has
    key, block and conv_ids. Conversations without turns end at the root, whose
    parent is null. Those with a null id are left out; no conversations make no
    nodes. Ids must be unique.
    """
    known = conversations.filter("conv_id is not null")
    paths = written(known.select("conv_id", _openings("turns").alias("path")).withColumn("end", F.element_at("path", -1)["key"]), "conversation_paths")
    sequences = written(
        paths.groupBy("end").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path")), "sequences"
    )
    continued = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("at")).select(F.col("at.key").alias("end")).distinct()
    leaves = written(sequences.join(continued, "end", "left_anti"), "leaf_sequences")
    totals = written(_node_totals(sequences, leaves), "opening_totals")

    # Each node belongs to its first leaf, so that its own bytes count once.
    steps = leaves.select(F.col("end").alias("leaf"), F.explode("path").alias("at")).select("leaf", F.col("at.key").alias("key"), F.col("at.size").alias("size"))
    steps = steps.join(totals, "key").withColumn("owned", F.col("owner") == F.col("leaf"))
    down = Window.partitionBy("leaf").orderBy("depth")
    steps = steps.select(
        *totals.columns,
        F.lag("conv_id").over(down).alias("parent_conv_id"),
        F.lead("owned").over(down).alias("owns_child"),
        F.sum(F.when(F.col("owned"), F.col("size")).otherwise(0)).over(down.rowsBetween(0, Window.unboundedFollowing)).alias("once"),
    )
    same = [F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_leaves", "said")]
    nodes = steps.groupBy("key").agg(*same, F.count_if("owns_child").alias("n_children"), F.sum("once").alias("once"))
    nodes = nodes.withColumn("saved_tokens", F.col("said") - F.col("once")).drop("said", "once")
    ends = paths.groupBy(F.col("end").alias("key"), F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
    return PrefixTree(nodes, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: SHA-256 of each node's ends in ascending order, comma-joined.

    The blocks of a node stream through one task in order, so a list of any
    length needs little memory.
    """

    def digests(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if k == key:
                    state.update(b"," + ids.encode())
                else:
                    done += [(key, state.hexdigest())] if state else []
                    key, state = k, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    rows = ends.select("key", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return rows.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(digests, "key binary, ends_sha256 string")
