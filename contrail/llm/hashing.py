"""Hashes of words and of runs of words, for many texts at once.

A hash is a polynomial in an odd base modulo 2^64, read off a running sum, so
every word or window costs the same whatever its length.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of the base."""
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each run, independent of where the run lies."""
    bits = max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, bits)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), bits)[starts])


class TextWords:
    """The words between ASCII white space of several texts: their hashes and the text each belongs to."""

    def __init__(self, texts: list[bytes | None]):
        data = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = ~_SPACE[data]
        step = np.diff(inside)
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        self.hashes = run_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_BASE)
        text_starts = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
        #: first word of each text, and the number of all words
        self.first = np.searchsorted(starts, text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """The first word of every run of ``length`` words that lies in one text."""
        at = np.arange(max(0, len(self.text) - length + 1))
        return at[self.text[at] == self.text[at + length - 1]]

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each run of words."""
        return run_hashes(self.hashes, starts, ends, _WORD_BASE)


def slices(texts: list[bytes | None], most_bytes: int = 2 << 20):
    """Consecutive ``(first index, texts)`` of about ``most_bytes``, so that arrays over them stay small."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > most_bytes:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text or b"") + 1
    if first < len(texts):
        yield first, texts[first:]
