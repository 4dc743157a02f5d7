"""Documents that repeat benchmark passages verbatim, found through suffix arrays.

The documents of an Arrow batch form a shard. Its suffix array sorts the word
suffixes that could start a match, cut at the window length; every suffix of
every benchmark item is then looked up by binary search. Adjacent matches join
into the longest verbatim spans. Benchmarks beyond a fixed size are searched
in blocks, so a task never holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_columns, written
from contrail.llm.words import plain_words, text_bytes

WINDOW = 10
#: Bytes of benchmark text that one pass over the documents looks up; a task holds about twenty times as much.
BLOCK_BYTES = 8 << 20
MATCHES = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<item_id: bigint, start: bigint, length: bigint>>>"


@dataclass
class TestSuffixes:
    """The windows of one block of benchmark items, ready for binary search."""

    word_ids: dict[bytes, int]
    low: np.ndarray  # smallest key of a suffix that starts with the window
    high: np.ndarray  # largest such key
    length: np.ndarray
    item: np.ndarray
    offset: np.ndarray  # of the window in its item


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def benchmark_suffixes(items: list[tuple[int, bytes | None]], window: int = WINDOW) -> TestSuffixes:
    """Every window of ``window`` words of the items; shorter items are one window."""
    ids: dict[bytes, int] = {}
    low, high, about = [np.empty((0, window), np.uint32)], [np.empty((0, window), np.uint32)], [np.empty((0, 3), np.int64)]
    for item, text in items:
        words = np.array([ids.setdefault(w, len(ids) + 1) for w in plain_words(text)], np.uint32)
        if not len(words):
            continue
        rest = (0, max(0, window - len(words)))
        low.append(sliding_window_view(np.pad(words, rest), window))
        high.append(sliding_window_view(np.pad(words, rest, constant_values=0xFFFFFFFF), window))
        starts = np.arange(len(low[-1]))
        about.append(np.column_stack([np.full_like(starts, min(len(words), window)), np.full_like(starts, item), starts]))
    length, item, offset = np.concatenate(about).T
    return TestSuffixes(ids, _keys(np.concatenate(low)), _keys(np.concatenate(high)), length, item, offset)


def _occurrences(words: np.ndarray, tests: TestSuffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` where a window of the tests occurs, and which window it is."""
    padded = np.append(words, np.zeros(window, words.dtype))
    gaps = np.flatnonzero(padded == 0)
    run = gaps[np.searchsorted(gaps, np.arange(len(words)))] - np.arange(len(words))
    starts = np.flatnonzero(run >= tests.length.min()) if len(tests.length) else np.array([], np.int64)
    keys = _keys(padded[starts[:, None] + np.arange(window)])
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    first, last = np.searchsorted(suffixes, tests.low, "left"), np.searchsorted(suffixes, tests.high, "right")
    counts = last - first
    which = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[order[first[which] + within]], which


def _spans(at: np.ndarray, which: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """Longest matches as rows (start, item, length): windows that continue each other are one span."""
    item, length = tests.item[which], tests.length[which]
    shift = at - tests.offset[which]
    order = np.lexsort((at, shift, item))
    at, item, length, shift = at[order], item[order], length[order], shift[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(at))[1:] - 1
    return np.column_stack([at[first], item[first], at[last] + length[last] - at[first]])


def match_shard(texts: list[bytes | None], tests: TestSuffixes, window: int = WINDOW) -> list[dict]:
    """For each text its number of words, how many lie in a match, and the matched spans."""
    found, ids = [plain_words(t) for t in texts], tests.word_ids
    starts = np.cumsum([0, *(len(w) + 1 for w in found)])  # a gap after each text
    words = np.zeros(starts[-1], np.uint32)
    for start, text in zip(starts, found):
        words[start : start + len(text)] = [ids.get(w, 0) for w in text]
    spans = _spans(*_occurrences(words, tests, window), tests)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, spans[:, 0], 1)
    np.add.at(cover, spans[:, 0] + spans[:, 2], -1)
    hits = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
    rows = [{"n_words": len(w), "n_hit": int(hits[b - 1] - hits[a]), "spans": []} for w, a, b in zip(found, starts, starts[1:])]
    for text, (start, item, length) in zip(np.searchsorted(starts, spans[:, 0], "right") - 1, spans.tolist()):
        rows[text]["spans"].append({"item_id": item, "start": start - int(starts[text]), "length": length})
    return rows


def matches(text: Column, tests: TestSuffixes, window: int = WINDOW) -> Column:
    """The matches of a text column with one block of benchmark items."""
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in ("item_id", "start", "length")])))])

    @F.arrow_udf(MATCHES)
    def of(texts: pa.Array) -> pa.Array:
        parts = [match_shard(text_bytes(texts.slice(i, 1000)), tests, window) for i in range(0, len(texts), 1000)]
        return pa.array([row for part in parts for row in part], kind)

    return of(text)


def _block_count(benchmark: DataFrame) -> int:
    """In how many blocks of about BLOCK_BYTES of text the items are read."""
    size = benchmark.filter("item_id is not null").agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0
    return 1 + size // BLOCK_BYTES


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes | None]]]:
    """The items in blocks, read one after the other, so the driver holds one at a time."""
    items = benchmark.filter("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    n = _block_count(benchmark)
    for k in range(n):
        yield [(r["item_id"], r["text"]) for r in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, spans`` for every row of ``docs(doc_id, text)``.

    A span gives the item, the first matched word (from 0) and the number of
    words of a longest verbatim match. Items without words, null items and null
    texts match nothing; items of fewer words than the window match as a whole.
    """
    alone, found = _block_count(benchmark) == 1, []
    for items in _blocks(benchmark):
        part = docs.select("doc_id", "text", matches(F.col("text"), benchmark_suffixes(items, window), window).alias("found"))
        if alone:
            return part.select("doc_id", "found.*")
        # written before the next block is read, so that neither driver nor tasks hold two
        found.append(written(part.select("doc_id", F.xxhash64("text").alias("text"), "found.*"), "contamination"))
    # bring the spans of a document together and count the covered words anew
    every = reduce(DataFrame.unionByName, found)
    # equal rows have equal spans in each block, so the set holds every span once; then each row comes back
    joined = every.groupBy("doc_id", "text").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"), (F.count(F.lit(1)) / len(found)).cast("int").alias("rows")
    )
    joined = joined.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("a"), (s["start"] + s["length"]).alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(ordered, zero, lambda t, s: F.struct((t["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(t["end"], s["a"]))).alias("n"), F.greatest(t["end"], s["b"]).alias("end")))
    return joined.select("doc_id", "n_words", covered["n"].alias("n_hit"), "spans")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, the words inside benchmark passages, and a digest of the items they come from."""
    items = F.array_sort(F.transform(F.array_distinct("spans.item_id"), lambda i: i.cast("string")))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which a benchmark window occurs; all columns stay as they are."""
    for k, items in enumerate(_blocks(benchmark)):
        if k:  # write what the block before has left, so that no task holds two blocks
            docs = written(docs, "uncontaminated")
        docs = docs.filter(matches(docs["text"], benchmark_suffixes(items))["n_hit"] == 0)
    return docs


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(read_columns(spark, root, "documents", "doc_id", "text"), read_columns(spark, root, "benchmark", "item_id", "text"))
