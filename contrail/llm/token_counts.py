"""Token counts by greedy longest match, in one pass over each word and without building its pieces.

The vocabulary is a trie. When a byte has no edge, the automaton follows a
failure link to the state that the rest of the match leads to, and adds the
number of tokens completed on the way, which is computed beforehand.
"""

from __future__ import annotations

import base64
import os
from collections import deque

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_columns
from contrail.llm.words import text_bytes

#: A word takes the space before it; numbers, signs and white space stand alone.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words whose counts a task remembers.
MEMORY = 200_000


class LongestMatchCounter(dict):
    """Counts the tokens of a word; as a mapping it remembers the words seen, up to MEMORY of them."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.edges: list[dict[int, int]] = [{}]
        token_ends = set()
        for token in vocabulary:
            state = 0
            for byte in token:
                state = self.edges[state].setdefault(byte, len(self.edges))
                if state == len(self.edges):
                    self.edges.append({})
            token_ends.add(state)
        token_ends.discard(0)
        if any(self.edges[0].get(b) not in token_ends for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.failure, self.popped = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in self.edges[parent].items():
                queue.append(state)
                if state in token_ends:  # the whole match is a token: start anew
                    self.popped[state] = 1
                    continue
                self.failure[state], self.popped[state] = self._step(self.failure[parent], byte, self.popped[parent])

    def _step(self, state: int, byte: int, count: int) -> tuple[int, int]:
        """The state after one more byte, and the count with the tokens completed on the way."""
        while byte not in self.edges[state]:
            count += self.popped[state]
            state = self.failure[state]
        return self.edges[state][byte], count

    def __missing__(self, word: str) -> int:
        state = count = 0
        for byte in word.encode():
            state, count = self._step(state, byte, count)
        while state:
            count += self.popped[state]
            state = self.failure[state]
        if len(self) < MEMORY:
            self[word] = count
        return count

    def __reduce__(self):
        return _restored, (self.edges, self.failure, self.popped)


def _restored(edges: list, failure: list, popped: list) -> LongestMatchCounter:
    counter = LongestMatchCounter.__new__(LongestMatchCounter)
    counter.edges, counter.failure, counter.popped = edges, failure, popped
    return counter


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    return [base64.b64decode(row.value.split()[0]) for row in spark.read.text(path).collect() if row.value.strip()]


def token_count(text: Column, counter: LongestMatchCounter) -> Column:
    """Tokens of a text column; none for null and empty texts."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        words = regex.compile(PIECE_PATTERN)
        return pa.array([sum(map(counter.__getitem__, words.findall(t.decode()))) if t else 0 for t in text_bytes(texts)], pa.int64())

    return of(text)


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` of every document; the vocabulary defaults to a file in the folder TOKENIZER_DIR names."""
    path = vocabulary or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counter = LongestMatchCounter(read_vocabulary(spark, path))
    return read_columns(spark, root, "documents", "doc_id", "text").select("doc_id", token_count(F.col("text"), counter).alias("n_tokens"))
