"""Exact medians of many columns at once, without sorting or shuffling their values.

A sample of the rows gives edges that lie close together around the middle of
each column. One pass counts how many values equal an edge or lie between two.
Often that settles the median; if not, the few values between the two edges
around it are fetched. The counts' size depends on the columns, not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose values give the edges.
SAMPLE_ROWS = 50_000
#: The most values between edges that are fetched; if there are more, some of them become edges.
MOST_FETCHED = 1_000_000
#: Edges are this many sample values apart within ``NEAR`` values of the middle, and ``FAR_STEP`` beyond.
NEAR, NEAR_STEP, FAR_STEP = 600, 4, 1_500


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column of ``width`` doubles a row as a matrix; nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)


def sums_by_key(batches: Iterable[pa.RecordBatch], dtype: type, exact: type | None = None) -> Iterator[tuple[tuple, np.ndarray]]:
    """Sum the arrays in the last column for each value of the columns before; rows come in order of these.

    The sums are of type ``exact``, by default that of the arrays.
    """
    key, total = None, None
    for batch in batches:
        *keys, arrays = (c.to_pylist() for c in batch.columns)
        for own, values in zip(zip(*keys), arrays):
            values = np.frombuffer(values, dtype)
            if own == key:
                total += values
            else:
                if total is not None:
                    yield key, total
                key, total = own, values.astype(exact or dtype)
    if total is not None:
        yield key, total


def _values(rows: DataFrame, width: int, ranges: list[tuple[int, float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each ``(column, lowest, highest)`` the values inside, in order, and their folds."""

    def inside(batches):
        found: list[list] = [[] for _ in ranges]
        for batch in batches:
            x, fold = np.ascontiguousarray(matrix(batch.column(0), width).T), batch.column(1).to_numpy()
            for own, (c, low, high) in zip(found, ranges):
                hit = np.flatnonzero((x[c] >= low) & (x[c] <= high))  # never true of NaN
                if len(hit):
                    own.append((x[c, hit], fold[hit]))
        for i, own in enumerate(found):
            if own:
                arrays = [pa.array([np.concatenate(part).tobytes()], pa.binary()) for part in zip(*own)]
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *arrays], ["range", "value", "fold"])

    parts: list[list] = [[(np.zeros(0), np.zeros(0, np.int32))] for _ in ranges]
    for r in rows.mapInArrow(inside, "range int, value binary, fold binary").collect():
        parts[r["range"]].append((np.frombuffer(r["value"]), np.frombuffer(r["fold"], np.int32)))
    out = []
    for own in parts:
        value, fold = (np.concatenate(part) for part in zip(*own))
        order = np.argsort(value, kind="stable")
        out.append((value[order] + 0.0, fold[order]))  # adding 0 makes -0.0 equal to 0.0
    return out


def _counts(rows: DataFrame, folds: int, edges: list[np.ndarray]) -> list[np.ndarray]:
    """Per column ``[fold, place]``: values equal to edge i have the place 2i + 1, those below it and above the last 2i."""

    def counted(batches):
        totals = [np.zeros(folds * (2 * len(e) + 1), np.int64) for e in edges]
        for batch in batches:
            x, fold = np.ascontiguousarray(matrix(batch.column(0), len(edges)).T), batch.column(1).to_numpy().astype(np.int64)
            for column, cuts, total in zip(x, edges, totals):
                known = ~np.isnan(column)
                own = column[known]
                below = np.searchsorted(cuts, own, "left")
                equal = cuts[np.minimum(below, len(cuts) - 1)] == own if len(cuts) else 0
                total += np.bincount(fold[known] * (2 * len(cuts) + 1) + 2 * below + equal, minlength=len(total))
        arrays = [pa.array(range(len(edges)), pa.int32()), pa.array([t.tobytes() for t in totals], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["column", "counts"])

    def summed(batches):
        for (column,), counts in sums_by_key(batches, np.int64):
            yield pa.RecordBatch.from_arrays([pa.array([column], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["column", "counts"])

    kind = "column int, counts binary"
    parts = rows.mapInArrow(counted, kind).repartition("column").sortWithinPartitions("column")
    found = {r["column"]: np.frombuffer(r["counts"], np.int64).reshape(folds, -1) for r in parts.mapInArrow(summed, kind).collect()}
    return [found.get(c, np.zeros((folds, 2 * len(e) + 1), np.int64)) for c, e in enumerate(edges)]


def _edges(sample: np.ndarray) -> np.ndarray:
    """Some of the sorted values: many around the middle, where the median is likely, and few elsewhere."""
    middle = len(sample) // 2
    near = sample[max(middle - NEAR, 0) : middle + NEAR : NEAR_STEP]
    return np.unique(np.concatenate([near, sample[::FAR_STEP], sample[-1:]]))


def medians_without_each_fold(rows: DataFrame, values: Column, width: int, fold: Column, folds: int) -> np.ndarray:
    """``[fold, column]``: the median of each column over the rows of all other folds.

    ``values`` is an array of ``width`` doubles; nulls and NaN are left out, and
    a column without values has the median 0. ``fold`` runs from 0 to
    ``folds - 1``.
    """
    table = rows.select(values.cast("array<double>"), F.coalesce(fold.cast("int"), F.lit(0)))
    size = table.count()
    sample = table.sample(SAMPLE_ROWS / size, seed=42) if size > SAMPLE_ROWS else table
    edges = [_edges(own) for own, _ in _values(sample, width, [(c, -np.inf, np.inf) for c in range(width)])]
    middle, n = np.zeros((folds, width, 2)), np.zeros((folds, width), np.int64)
    while True:
        counts = _counts(table, folds, edges)
        between: dict[tuple[int, float, float], list] = {}
        sizes = {}
        for g, c in np.ndindex(folds, width):
            others = counts[c].sum(axis=0) - counts[c][g]
            upto, n[g, c] = np.cumsum(others), others.sum()
            for i, rank in enumerate(((n[g, c] - 1) // 2, n[g, c] // 2) if n[g, c] else ()):
                place = int(np.searchsorted(upto, rank, side="right"))
                if place % 2:
                    middle[g, c, i] = edges[c][place // 2]
                    continue
                cuts = np.concatenate([[-np.inf], np.nextafter(edges[c], np.inf)]), np.concatenate([np.nextafter(edges[c], -np.inf), [np.inf]])
                key = c, float(cuts[0][place // 2]), float(cuts[1][place // 2])
                between.setdefault(key, []).append((g, i, rank - (upto[place - 1] if place else 0)))
                sizes[key] = int(counts[c][:, place].sum())
        if not between:
            break
        few = sum(sizes.values()) <= MOST_FETCHED
        share = min(1.0, SAMPLE_ROWS / max(sizes.values()))
        found = _values(table if few else table.sample(share, seed=42), width, list(between))
        for (c, _, _), (own, of), wanted in zip(between, found, between.values()):
            if few:
                for g, i, rank in wanted:
                    middle[g, c, i] = own[of != g][rank]
            else:
                edges[c] = np.union1d(edges[c], own[:: max(len(own) // NEAR, 1)])
        if few:
            break
    equal = middle[:, :, 0] == middle[:, :, 1]
    return np.where(n > 0, np.where(equal, middle[:, :, 0], 0.5 * middle[:, :, 0] + 0.5 * middle[:, :, 1]), 0.0)


def medians(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """The exact median of each column."""
    values = F.array(*[F.col(c).cast("double") for c in columns])
    # one more fold, which is empty, to leave out
    found = medians_without_each_fold(rows, values, len(columns), F.lit(0), 2)[1]
    return dict(zip(columns, found.tolist()))
