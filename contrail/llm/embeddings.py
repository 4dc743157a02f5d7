"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

A table projects the normalised vectors onto random directions and cuts each
projection into cells; vectors in the same cells share a bucket. The number of
directions follows the number of vectors, so that unrelated ones rarely meet,
and the number of tables then follows from the recall wanted for pairs right at
the threshold (closer pairs are found more surely). Equal vectors are compared
once. Large buckets are cut into blocks, every pair of blocks is one unit of
work, and a unit gives counts and one link a vector, not its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import read_columns, written

MIN_COSINE = 0.95
RECALL = 0.98
CELL = 2.0
#: Vectors of a bucket that one unit compares with each other or with another block.
BLOCK_ROWS = 1000
#: Rows that share one call of the comparing function.
CALL_ROWS = 16000


def same_cell_odds(distance: float, cell: float = CELL) -> float:
    """Odds that two points at this distance fall in the same cell of a random projection."""
    c = cell / distance
    return math.erf(c / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def plan_tables(n: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Directions per table and tables for n vectors."""
    directions = max(1, math.ceil(math.log(max(n, 2)) / -math.log(same_cell_odds(math.sqrt(2)))))
    found = same_cell_odds(math.sqrt(max(2 - 2 * min_cosine, 1e-6))) ** directions
    return directions, max(1, math.ceil(math.log(1 - recall) / math.log1p(-found)))


def bucket_keys(unit: np.ndarray, directions: int, tables: int) -> np.ndarray:
    """One 64-bit bucket key for each unit vector and table."""
    rng = np.random.default_rng([unit.shape[1], directions, tables])
    axes = rng.standard_normal((unit.shape[1], tables * directions))
    shifts = rng.uniform(0, CELL, tables * directions)
    cells = np.floor((unit @ axes + shifts) / CELL).astype(np.int64).view(np.uint64).reshape(len(unit), tables, directions)
    spread = rng.integers(1, 2**63, (tables, directions), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (cells * spread).sum(axis=2, dtype=np.uint64) + rng.integers(1, 2**63, tables, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of n nodes under the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def compare_unit(unit: np.ndarray, keys: np.ndarray, table: int, block: np.ndarray, copies: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of one bucket's unit that no earlier table shows, and the root of its links.

    With two blocks only pairs across them count, as other units compare each block with itself.
    """
    a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
    across = (block[a] != block[b]) | (block.min() == block.max())
    a, b = a[across], b[across]
    new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    links = np.bincount(a[new], copies[b[new]], len(unit)) + np.bincount(b[new], copies[a[new]], len(unit))
    return links.astype(np.int64), _roots(len(unit), a, b)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have a direction, one for each vec_id."""
    v = F.col("embedding")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(v.isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return usable.groupBy("vec_id").agg(F.min(v.cast("array<double>")).alias("embedding"))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors link if the search finds them and their cosine is at least
    ``min_cosine``. Vectors that are null, zero or hold null or non-finite
    components, and those of another length, link with nothing. Of rows that
    repeat a vec_id the smallest vector counts.
    """
    usable = written(_usable(vectors), "vectors")
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = written(distinct, "distinct_vectors")
    directions, tables = plan_tables(distinct.count(), min_cosine)

    def buckets(batches):
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(rows.offsets.to_numpy())
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                x = np.asarray(rows.take(pa.array(at)).flatten()).reshape(-1, length)
                keys = bucket_keys(_unit(x), directions, tables)
                columns = [np.tile(np.arange(tables, dtype=np.int32), len(at)), keys.ravel(), np.repeat(ids[at], tables)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["table", "bucket", "rep"])

    members = written(distinct.select("rep", "embedding").mapInArrow(buckets, "table int, bucket long, rep long"), "vector_buckets")
    shared = members.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    units = members.join(shared, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
    units = units.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    units = units.select("table", "bucket", "rep", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    units = written(units, "vector_units")
    calls = 1 + units.count() // CALL_ROWS

    def compare(table):
        unit = _unit(np.asarray(table["embedding"].combine_chunks().flatten()).reshape(table.num_rows, -1))
        rep, copies, block, which = (table[c].to_numpy() for c in ("rep", "copies", "block", "table"))
        keys = bucket_keys(unit, directions, tables)
        group = np.column_stack([table[c].to_numpy() for c in ("bucket", "first", "second", "table")])
        order = np.lexsort([rep, *group.T])
        ends = np.append(np.flatnonzero((np.diff(group[order], axis=0) != 0).any(axis=1)) + 1, len(order))
        links, root, start = np.zeros(len(rep), np.int64), np.arange(len(rep)), 0
        for end in ends:
            at = order[start:end]
            links[at], local = compare_unit(unit[at], keys[at], which[at[0]], block[at], copies[at], min_cosine)
            root[at] = at[local]
            start = end
        some = (links > 0) | (root != np.arange(len(rep)))
        return pa.table({"rep": rep[some], "links": links[some], "root": rep[root][some]})

    call = F.pmod(F.xxhash64("table", "bucket", "first", "second"), F.lit(calls))
    work = units.join(distinct, "rep").groupBy(F.size("embedding"), call)
    found = written(work.applyInArrow(compare, "rep long, links long, root long"), "vector_links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    groups = distinct.join(counts, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    groups = groups.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    known = usable.join(groups, "embedding").select("vec_id", "n_links", "component_id")
    out = vectors.select("vec_id").join(known, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_vectors(read_columns(spark, root, "embeddings", "vec_id", "embedding"))
