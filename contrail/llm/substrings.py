"""Long passages that documents share, found in the corpus's De Bruijn graph of words.

Every window of words is an edge of the graph. An edge is repeated if another
document has it too. Most edges occur once, so a first pass counts, in place of
all edges, one short run of words for each neighbourhood: its anchor, the
smallest hash among the runs in a window, which equal windows share. Anchors
that occur more than once set bits of a filter of fixed size, and only windows
that pass it are compared. The filter never hides a repeat; a fuller one only
lets more through.

Consecutive edges with one anchor are compacted to a path before they are
compared. Where an anchor has several paths the graph branches, and there the
single edges are compared as well. Repeats keep the coordinates of their source
and join to spans where these advance in step. Hashes only propose a span: words
are removed where they equal the words at the source.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.hashing import TextWords, slices
from contrail.llm.tables import read_columns, release_shuffles, written
from contrail.llm.words import text_bytes

WINDOW = 13
#: Words of the short runs that stand for a neighbourhood.
ANCHOR = 5
FILTER_BITS = 27
FILTER_PIECES = 512
#: Bytes of source passages that a task hands on at once.
BATCH_BYTES = 4 << 20


def _anchors(words: TextWords, at: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a short run inside each window."""
    runs = np.arange(max(0, len(words.text) - ANCHOR + 1))
    least, span = words.run_hashes(runs, runs + ANCHOR), 1
    whole = window - ANCHOR + 1
    while span < whole:
        step = min(span, whole - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    return least[at]


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor`` hashes that more than one document has."""

    def anchors(batches):
        for batch in batches:
            for _, texts in slices(text_bytes(batch.column(0))):
                words = TextWords(texts)
                at = words.windows(window)
                hashes, text = _anchors(words, at, window), words.text[at]
                new = np.ones(len(at), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                hashes, text = hashes[new], text[new]
                order = np.argsort(hashes, kind="stable")  # texts stay in order within a hash
                hashes, text = hashes[order], text[order]
                new = np.ones(len(order), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().filter("count > 1").select("anchor")


def _filter_of(anchors: DataFrame) -> Broadcast:
    """A bit for each possible value of the low FILTER_BITS bits: set if an anchor has it."""
    size = (1 << FILTER_BITS) // FILTER_PIECES
    low = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    places = anchors.select(F.floor(low / size).alias("piece"), (low % size).alias("bit")).distinct()

    def pack(key, table):
        bits = np.zeros(size, bool)
        bits[table["bit"].to_numpy()] = True
        return pa.table({"piece": [key[0].as_py()], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bits = np.zeros((FILTER_PIECES, size // 8), np.uint8)
    for row in places.groupBy("piece").applyInArrow(pack, "piece long, bits binary").collect():  # 2^FILTER_BITS bits at most
        bits[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return anchors.sparkSession.sparkContext.broadcast(bits.ravel())


def _paths(docs: DataFrame, passing: Broadcast, window: int, compact: bool) -> DataFrame:
    """``anchor, hash, doc_id, start, n``: the windows whose anchor passes the filter.

    With ``compact`` consecutive windows with one anchor are one path of n
    windows, else each is a row. The hash covers all words of the path.
    """

    def paths(batches):
        bits = passing.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in slices(text_bytes(batch.column(1))):
                words = TextWords(texts)
                at = words.windows(window)
                anchors = _anchors(words, at, window)
                low = anchors & np.uint64((1 << FILTER_BITS) - 1)
                passes = (bits[(low >> np.uint64(3)).astype(np.int64)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, anchors = at[passes], anchors[passes]
                new = np.ones(len(at), bool)
                if compact:
                    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1)
                n = np.diff(np.append(np.flatnonzero(new), len(at)))
                at, text = at[new], words.text[at[new]]
                columns = [
                    anchors[new].view(np.int64),
                    words.run_hashes(at, at + n + window - 1).view(np.int64),
                    ids[first + text].astype(np.int64),
                    (at - words.first[text]).astype(np.int32),
                    n.astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "hash", "doc_id", "start", "n"])

    found = docs.filter("doc_id is not null").select("doc_id", "text")
    return found.mapInArrow(paths, "anchor long, hash long, doc_id long, start int, n int")


def _sources(paths: DataFrame) -> DataFrame:
    """``anchor, hash, source, last``: the first place of each distinct path, and the largest doc_id that has it."""
    return paths.groupBy("anchor", "hash").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.min(F.struct("doc_id", "start"))["start"].alias("source_start"))


def _repeats(paths: DataFrame, sources: DataFrame) -> DataFrame:
    """The paths that start in a document with a smaller id too."""
    found = paths.join(sources.filter("source_id < last").drop("last"), ["anchor", "hash"]).filter("doc_id > source_id")
    return found.select("doc_id", "source_id", (F.col("source_start") - F.col("start")).alias("shift"), "start", "n")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, length, source_id, source_start``: passages of at least ``window`` words that start earlier in the corpus.

    A span's words (from ``start``) equal those of the source, a document with
    a smaller id. Spans of one document may overlap where the source changes.
    Documents without an id have no spans and are no source.
    """
    passing = _filter_of(_repeated_anchors(docs, window))
    release_shuffles(docs.sparkSession)
    paths = written(_paths(docs, passing, window, compact=True), "graph_paths")
    sources = written(_sources(paths), "graph_sources")
    branching = sources.groupBy("anchor").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).filter("least < most")
    passing = _filter_of(branching.select("anchor"))
    repeats = written(_repeats(paths, sources), "repeated_paths")
    release_shuffles(docs.sparkSession)
    edges = written(_paths(docs, passing, window, compact=False), "graph_edges")
    repeats = repeats.unionByName(written(_repeats(edges, _sources(edges)), "repeated_edges"))
    release_shuffles(docs.sparkSession)

    @F.arrow_udf("array<struct<start: int, length: int>>")
    def joined(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            spans: list[dict] = []
            for path in row.as_py():  # in order of start
                end = path["start"] + path["n"]
                if spans and path["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": path["start"], "end": end})
            out.append([{"start": s["start"], "length": s["end"] - s["start"] + window - 1} for s in spans])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))

    # a repeat that goes on keeps its distance to the source
    steps = repeats.groupBy("doc_id", "source_id", "shift").agg(F.array_sort(F.collect_list(F.struct("start", "n"))).alias("paths"))
    spans = steps.select("doc_id", "source_id", "shift", F.inline(joined("paths")))
    return spans.select("doc_id", "start", "length", "source_id", (F.col("start") + F.col("shift")).alias("source_start"))


def _source_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``source_id, source_start, length, words``: the words at the source of every span, from each row with the source's id."""
    places = spans.groupBy("source_id").agg(F.collect_set(F.struct("source_start", "length")).alias("places"))

    def passages(batches):
        kinds = {"source_id": pa.int64(), "source_start": pa.int32(), "length": pa.int32(), "words": pa.binary()}
        for batch in batches:
            rows, size = [], 0
            for source, text, wanted in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2)):
                words = text.split() if text else []
                for place in wanted.as_py():
                    start, length = place["source_start"], place["length"]
                    rows.append((source, start, length, b" ".join(words[start : start + length])))
                    size += len(rows[-1][-1])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    found = docs.select(F.col("doc_id").alias("source_id"), "text").join(places, "source_id")
    return found.mapInArrow(passages, "source_id long, source_start int, length int, words binary")


def _equal_runs(words: list[bytes], source: list[bytes], window: int) -> list[tuple[int, int]]:
    """Begin and end of every run of at least ``window`` words that agree place by place."""
    n = min(len(words), len(source))
    breaks = [-1, *(i for i in range(n) if words[i] != source[i]), n]
    return [(a + 1, b) for a, b in zip(breaks, breaks[1:]) if b - a > window]


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs(doc_id, text)``.

    kept joins by one space the words that no repeated span covers. Each span is
    compared with the words at its source first. Null and empty texts have no
    words and keep an empty text.
    """
    spans = written(repeated_spans(docs, window), "repeated_spans")
    release_shuffles(docs.sparkSession)
    passages = written(_source_passages(docs, spans), "source_passages")
    release_shuffles(docs.sparkSession)
    proposed = spans.join(passages, ["source_id", "source_start", "length"]).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: binary>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, proposed in zip(text_bytes(texts), spans):
            words = text.split() if text else []
            stay = np.ones(len(words), bool)
            for span in proposed.as_py() or []:
                start, source = span["start"], span["words"].split()
                own = words[start : start + len(source)]
                for a, b in [(0, len(own))] if own == source else _equal_runs(own, source, window):
                    stay[start + a : start + b] = False
            out.append({"n_words": len(words), "n_removed": len(words) - int(stay.sum()), "kept": b" ".join(compress(words, stay.tolist()))})
        return pa.array(out, kind)

    cut = docs.select("doc_id", "text").join(proposed, "doc_id", "left").select("doc_id", keep("text", "spans").alias("cut"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what stays."""
    cut = remove_repeated_spans(read_columns(spark, root, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
