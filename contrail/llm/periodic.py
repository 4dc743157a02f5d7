"""Passages that repeat themselves back to back, such as a line pasted over and over.

Such a run equals itself moved by its period over at least as many words as it
is guaranteed to overlap, so a block of words inside the overlap comes again
one period later. Blocks at every k-th word are looked up in an index of all
passages of k words of the same document, with k growing with the distance: an
overlap of 2k - 1 words always holds a whole block. Blocks that follow each
other at one distance lie on one diagonal, which is extended only once. Hence a
text of n words has at most about 2n pairs for each size of block, even if it
says the same word n times.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.hashing import slices
from contrail.llm.words import text_bytes

MIN_LENGTH = 12


def _number_repeated(keys: np.ndarray) -> np.ndarray:
    """A number from 1 for every key that occurs more than once, equal for equal keys; 0 for the others."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (np.cumsum(counts > 1) * (counts > 1))[which]


def _index_passages(words: np.ndarray) -> list[np.ndarray]:
    """For s = 0, 1, ...: the number of the passage of 2^s words at every place, 0 where it occurs once."""
    index = [_number_repeated(words)]
    while index[-1].any():
        last, step = index[-1], 1 << (len(index) - 1)
        longer = np.zeros(len(words), np.int64)
        at = np.flatnonzero((last[:-step] > 0) & (last[step:] > 0))
        longer[at] = _number_repeated(last[at] << 32 | last[at + step])
        index.append(longer)
    return index


def _recurring_blocks(passages: np.ndarray, k: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance for each block of k words that comes again ``least`` to ``most - 1`` words later.

    Only the first of blocks that follow each other at the same distance is
    returned, since the others lie on the same diagonal.
    """
    n = len(passages)
    at = np.flatnonzero(passages)
    keys = np.sort(passages[at] * n + at)
    blocks = at[at % k == 0]
    base = passages[blocks] * n
    low = np.searchsorted(keys, base + np.minimum(blocks + least, n))
    found = np.searchsorted(keys, base + np.minimum(blocks + most, n)) - low
    starts = np.repeat(blocks, found)
    partner = np.arange(len(starts)) + np.repeat(low - np.cumsum(found) + found, found)
    distances = keys[partner] % n - starts
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    first = np.ones(len(starts), bool)
    first[1:] = (distances[1:] != distances[:-1]) | (starts[1:] != starts[:-1] + k)
    return starts[first], distances[first]


def _equal_words(index: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from places a and b (a < b) on, or before them if not ``forward``."""
    agreed = np.zeros(len(a), np.int64)
    for s in reversed(range(len(index))):
        move = agreed if forward else -agreed - (1 << s)
        x, y = a + move, b + move
        inside = (x >= 0) & (y < len(index[s]))
        left, right = index[s][np.where(inside, x, 0)], index[s][np.where(inside, y, 0)]
        agreed += (inside & (left > 0) & (left == right)).astype(np.int64) << s
    return agreed


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows of start, length and smallest period, in order of start, then period.

    A run has at least ``min_length`` words and two periods, and no word beside
    it continues it. ``words`` are numbers, equal for equal words.
    """
    index, runs = _index_passages(words), [np.zeros((0, 3), np.int64)]
    least = 1
    # the largest k with 2k - 1 words in half of the shortest run
    level = max(1, ((min_length + 1) // 2 + 1) // 2).bit_length() - 1
    while level < len(index) and index[level].any():
        k = 1 << level
        starts, periods = _recurring_blocks(index[level], k, least, 4 * k)
        before = _equal_words(index, starts, starts + periods, forward=False)
        lengths = before + _equal_words(index, starts, starts + periods, forward=True) + periods
        long = lengths >= np.maximum(min_length, 2 * periods)
        runs.append(np.column_stack([starts - before, lengths, periods])[long])
        level, least = level + 1, 4 * k
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.ones(len(found), bool)  # a multiple of the period gives the same passage again
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: list[bytes | None], min_length: int):
    """Words, runs and remaining text of each text."""
    split = [t.split() if t else [] for t in texts]
    sizes = np.array([len(w) for w in split])
    ends = np.cumsum(sizes)
    coded = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode()
    # a word has another number in every text, so that no run crosses texts
    codes = np.repeat(np.arange(len(texts)), sizes) * (len(coded.dictionary) + 1) + coded.indices.to_numpy()
    runs = find_runs(codes, min_length)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edges[:-1]) == 0
    parts = np.searchsorted(runs[:, 0], np.append(0, ends))
    for i, words in enumerate(split):
        first, own = ends[i] - sizes[i], runs[parts[i] : parts[i + 1]]
        if len(own):
            words = list(compress(words, stays[first : ends[i]].tolist()))
        spans = [{"start": s - first, "length": n, "period": p} for s, n, p in own.tolist()]
        yield {"n_words": sizes[i], "runs": spans, "text": b" ".join(words).decode()}


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists start, length and period in words, counted from 0, of every
    stretch of at least ``min_length`` words that says the same thing twice or
    more in a row. ``text`` keeps the first period of each, with one space
    between words. Null and empty texts have no words, no runs and an empty
    text; rows that repeat an id are treated apart.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        parts = slices(text_bytes(texts))
        return pa.array([row for _, part in parts for row in _collapse(part, min_length)], kind)

    return docs.select("doc_id", collapsed("text").alias("out")).select("doc_id", "out.n_words", "out.runs", "out.text")
