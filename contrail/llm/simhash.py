"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints within ``max_bits`` differing bits must, for any split of the
64 bits into m parts with thresholds that sum to ``max_bits - m + 1``, be
within the threshold of at least one part (a threshold of -1 skips the part).
Correlated bits share a part, so the other parts stay selective, and dynamic
programming picks the thresholds with the fewest estimated candidates. The
probe groups the fingerprints that meet in some part. Small groups are verified
pair by pair. In large ones each fingerprint is written to every value within
half the distance, and two link when they meet at one value. At most 65 can meet
there for two bits, so a large group of near copies gives rows in proportion to
its size, never all of its pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import read_columns, written
from contrail.llm.words import text_bytes

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints that meet in one part and are still compared pair by pair.
SMALL_GROUP = 32


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    when over half of the shingles' XXH64 values have it. Texts with fewer words
    than a shingle are one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        block = np.array(hashes[i : i + 65536], dtype=">u8")
        counts += np.unpackbits(block.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in text_bytes(texts)], pa.int64())

    return of(text)


def _bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""

    def partial(batches):
        joint, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            joint += bits.T @ bits
            n += len(values)
        cells = np.append(joint.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells))), pa.array(cells.astype(np.int64))], ["cell", "n"])

    rows = fingerprints.mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in rows:
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _correlated_parts(n: int, joint: np.ndarray, m: int) -> list[list[int]]:
    """Split the bits into m parts of nearly equal size, correlated bits together."""
    p = np.diag(joint) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs((joint / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    left, parts = set(range(BITS)), []
    for k in range(m):
        free = sorted(left)
        part = [max(free, key=lambda b: strength[b, free].sum())]
        while len(part) < BITS // m + (k < BITS % m):
            part.append(max(sorted(left - set(part)), key=lambda b: strength[b, part].sum()))
        parts.append(part)
        left -= set(part)
    return parts


def _distance_odds(p: np.ndarray, most: int) -> np.ndarray:
    """Odds that two fingerprints differ in at most 0, 1, ... ``most`` of the bits with set rates ``p``."""
    exact = np.zeros(most + 1)
    exact[0] = 1
    for differ in 2 * p * (1 - p):
        exact[1:] = exact[1:] * (1 - differ) + exact[:-1] * differ
        exact[0] *= 1 - differ
    return np.cumsum(exact)


def plan_parts(n: int, joint: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with their thresholds, for the fewest estimated candidates and probes."""
    rates, best = np.diag(joint) / max(n, 1), None
    for m in range(1, max_bits + 2):
        # states: thresholds spent so far -> (cost, choices)
        states = {0: (0.0, [])}
        for part in _correlated_parts(n, joint, m):
            odds, then = _distance_odds(rates[part], max_bits), {}
            for spent, (cost, chosen) in states.items():
                for t in range(-1, max_bits + 1):
                    probes = sum(comb(len(part), d) for d in range(t + 1))
                    more = cost + (n * probes + n * n * odds[t] if t >= 0 else 0)
                    if spent + t not in then or more < then[spent + t][0]:
                        then[spent + t] = (more, [*chosen, (part, t)])
            states = then
        cost, chosen = states[max_bits - m + 1]
        if best is None or cost < best[0]:
            best = (cost, chosen)
    return [(part, t) for part, t in best[1] if t >= 0]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit number with these bits set (bit 0 is the highest)."""
    mask = sum(1 << (BITS - 1 - b) for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _values_near(bits: list[int], distance: int) -> Column:
    """One row for each value that differs from the column fingerprint in at most ``distance`` of the bits."""
    flips = [F.lit(_mask(chosen)) for d in range(distance + 1) for chosen in combinations(bits, d)]
    return F.explode(F.transform(F.array(*flips), lambda flip: F.col("fingerprint").bitwiseXOR(flip)))


def _probes(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``part, value, fingerprint, n``: fingerprints that meet others in a part, with the number that meet there."""
    n, joint = _bit_statistics(distinct)
    probes = None
    for k, (part, threshold) in enumerate(plan_parts(n, joint, max_bits)):
        near = distinct.select("fingerprint", _values_near(part, threshold).alias("value"))
        of_part = F.col("value").bitwiseAND(F.lit(_mask(part)))
        near = near.select("fingerprint", F.lit(k).alias("part"), of_part.alias("value"))
        probes = near if probes is None else probes.unionByName(near)
    met = probes.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return written(probes.join(met, ["part", "value"]), "fingerprint_probes")


def _pairs(probes: DataFrame, max_bits: int) -> DataFrame:
    """Links inside small groups, pair by pair."""
    groups = probes.groupBy("part", "value").agg(F.collect_set("fingerprint").alias("members"))
    near = groups.select("members", F.explode("members").alias("a"))
    linked = F.filter("members", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_bits))
    return near.select("a", F.explode(linked).alias("b"))


def _meetings(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links inside large groups, through the values halfway between fingerprints."""
    everywhere, inner = list(range(BITS)), max_bits // 2
    near = fingerprints.select("fingerprint", _values_near(everywhere, max_bits - inner).alias("value"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= inner
    anchor = F.min(F.when(close, F.col("fingerprint"))).over(Window.partitionBy("value"))
    return near.select(F.col("fingerprint").alias("a"), anchor.alias("b")).filter("a != b")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` that connect exactly the fingerprints that chains of ``max_bits`` or fewer differing bits connect."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    probes = _probes(distinct, max_bits)
    crowded = probes.filter(F.col("n") > SMALL_GROUP).select("fingerprint").distinct()
    return _pairs(probes.filter(F.col("n") <= SMALL_GROUP), max_bits).unionByName(_meetings(crowded, max_bits)).distinct()


def _members(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_id, fingerprint, first`` per row; first is the row of the group with the smallest doc_id (nulls last) and text_id."""
    prints = docs.select("doc_id", _text_id().alias("text_id"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    prints = written(prints, "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    distinct = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    distinct = distinct.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = distinct.groupBy("component").agg(F.min("first").alias("first"))
    groups = written(distinct.drop("first").join(firsts, "component").select("fingerprint", "first"), "near_copy_groups")
    return prints.join(groups, "fingerprint")


def _text_id() -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64("text")


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    component_id is the smallest doc_id among the documents that chains of
    fingerprints with at most ``max_bits`` differing bits reach. Null and empty
    texts have fingerprint zero and link like any other; repeated rows stay; a
    null doc_id keeps its row and names a component only if it has no other id.
    """
    return _members(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of near copies.

    It is the row with the smallest doc_id. A row without an id stays only if
    its group has no id, and of repeated rows one stays. Rows that share a
    doc_id but not the text are judged apart.
    """
    members = _members(docs, shingle_words, max_bits)
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    counted = members.groupBy("doc_id", "text_id").agg(F.bool_or(stays).alias("stays"), F.count(F.lit(1)).alias("n"))
    marked = written(counted.filter("not stays or n > 1"), "near_copies").alias("marked")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _text_id().alias("text_id")).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("marked.doc_id")) & (F.col("rows.text_id") == F.col("marked.text_id"))
    repeated = rows.join(marked.filter("stays"), same, "left_semi").dropDuplicates(["doc_id", "text_id"])
    return rows.join(marked, same, "left_anti").unionByName(repeated).select("row.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return group_near_copies(read_columns(spark, root, "documents", "doc_id", "text"))
