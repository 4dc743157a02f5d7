"""Gradient-boosted trees with penalised leaves, many models in one pass over the rows.

Each feature is cut into bins once. Then one job per tree level adds up, for
every model, open node, feature and bin, the first and second derivatives of
the loss, and chooses the best split where these sums meet. Folds and candidate
settings of a search grow together, so a job reads the rows once for all of
them. A task hands on sums whose size depends on the models, not on its rows,
and the driver sees only the chosen splits.

A leaf with derivative sums g and h has the value -soft(g, l1) / (h + l2), where
soft moves g towards 0 by l1; larger penalties mean smaller leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.medians import matrix, sums_by_key
from contrail.session import stored

SEED = 42
BINS = 32
#: Rows whose values give the bins; every row takes part in the sums.
SAMPLE_ROWS = 20_000
#: Trees after which the rows are written anew with the models' outputs so far.
REFRESH = 10
#: A leaf never needs more than this share of all rows' weight, so that small tables can split.
MOST_LEAF_SHARE = 0.05
ROWS_PER_TASK = 200_000
LEAST_ROWS_PER_TASK = 2_000
#: Rows stored as one record, so that a pass handles whole arrays instead of rows.
BLOCK_ROWS = 32_768


@dataclass(frozen=True)
class TreeParams:
    """Settings of one model. ``min_weight`` is the least sum of second derivatives in a leaf."""

    trees: int = 20
    depth: int = 3
    step: float = 0.1
    l1: float = 20.0
    l2: float = 10.0
    min_weight: float = 400.0
    row_share: float = 1.0
    feature_share: float = 1.0

    def as_dict(self) -> dict:
        return asdict(self)


@dataclass
class Ensemble:
    """Trees as arrays [tree, node]; the children of node i are 2i + 1 and 2i + 2, and feature -1 marks a leaf."""

    base: float
    logistic: bool
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The raw output of each row: log-odds of a classifier, or the predicted value."""
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                right = x[rows, feature[node]] > threshold[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            out += value[node]
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class-1 probabilities of a classifier, or predicted values."""
        return 1 / (1 + np.exp(-self.margins(x))) if self.logistic else self.margins(x)

    def importances(self, n_features: int) -> np.ndarray:
        """Each feature's share of the loss that all splits save."""
        inner = self.feature >= 0
        total = np.bincount(self.feature[inner], weights=self.gain[inner], minlength=n_features)
        return total / (total.sum() or 1.0)

    def nodes(self) -> pd.DataFrame:
        """One row per reachable node: tree, node, feature, threshold, value, cover, gain."""
        there = np.zeros(self.feature.shape, bool)
        there[:, 0] = True
        for i in range(self.feature.shape[1] // 2):
            there[:, 2 * i + 1] = there[:, 2 * i + 2] = there[:, i] & (self.feature[:, i] >= 0)
        tree, node = np.nonzero(there)
        columns = {name: getattr(self, name)[there] for name in ("feature", "threshold", "value", "cover", "gain")}
        return pd.DataFrame({"tree": tree, "node": node, **columns})

    @staticmethod
    def from_nodes(nodes: pd.DataFrame, base: float, logistic: bool) -> Ensemble:
        """The ensemble that gave these :meth:`nodes`."""
        shape = (int(nodes["tree"].max()) + 1, (1 << (int(nodes["node"].max()) + 1).bit_length()) - 1) if len(nodes) else (0, 1)
        arrays = {name: np.full(shape, -1 if name == "feature" else 0.0, np.int64 if name == "feature" else np.float64) for name in ("feature", "threshold", "value", "cover", "gain")}
        for name, array in arrays.items():
            array[nodes["tree"], nodes["node"]] = nodes[name]
        return Ensemble(base, logistic, **arrays)


@dataclass
class Fit:
    """A model to grow: it learns from the rows of its task in all folds but ``fold`` (-1: from all folds)."""

    params: TreeParams
    logistic: bool
    task: int = 0
    fold: int = -1
    base: float = 0.0
    pos_weight: float = 1.0
    #: finished trees of (feature, bin, value, cover, gain) arrays, and how many of them the stored outputs hold
    trees: list = field(default_factory=list)
    stored: int = 0


def bin_edges(x: np.ndarray, bins: int = BINS) -> list[np.ndarray]:
    """Upper ends of at most ``bins - 1`` bins per column: between all values if few, else at quantiles."""
    out = []
    for column in x.T:
        values = np.unique(column)
        out.append((values[1:] + values[:-1]) / 2 if len(values) <= bins else np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])))
    return out


def _derivatives(fit: Fit, label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not fit.logistic:
        return margin - label, np.ones(len(label))
    p = 1 / (1 + np.exp(-margin))
    weight = np.where(label == 1, fit.pos_weight, 1.0)
    return weight * (p - label), weight * p * (1 - p)


def _leaf_of(tree, bins: np.ndarray) -> np.ndarray:
    """The node that each row of bins[feature, row] reaches in a (possibly unfinished) tree."""
    node = np.zeros(bins.shape[1], np.int32)
    for i in np.flatnonzero(tree[0] >= 0).tolist():  # parents come before their children
        node += (node == i) * (i + 1 + (bins[tree[0][i]] > int(tree[1][i])).astype(np.int32))
    return node


def _share(ids: np.ndarray, tree: int) -> np.ndarray:
    """A number from 0 to 1 per row and tree that does not depend on how rows are dealt out."""
    x = (ids.view(np.uint64) ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(11)) / 2.0**53


def _soft(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0)


def leaf_value(g, h, params: TreeParams):
    """Step times the value that lowers the penalised loss most."""
    return -params.step * _soft(g, params.l1) / (h + params.l2)


def best_split(sums: np.ndarray, params: TreeParams, least: float, features: np.ndarray):
    """``feature, bin, gain, left g, left h, right g, right h`` for sums[g or h, feature, bin]; feature -1 if no split helps.

    Either side keeps at least ``least`` of h.
    """
    left = np.cumsum(sums, axis=2)[:, :, :-1]
    total = sums[:, 0].sum(axis=1)
    right = total[:, None, None] - left

    def score(g, h):
        return _soft(g, params.l1) ** 2 / (h + params.l2)

    gain = score(*left) + score(*right) - score(*total)
    gain = np.where((left[1] >= least) & (right[1] >= least) & features[:, None], gain, 0.0)
    f, b = np.unravel_index(np.argmax(np.round(gain, 9)), gain.shape)
    return (int(f) if gain[f, b] > 1e-9 else -1, int(b), float(gain[f, b]), *map(float, (*left[:, f, b], *right[:, f, b])))


def _feature_choice(params: TreeParams, tree: int, width: int) -> np.ndarray:
    """The features that a tree may use."""
    chosen = np.zeros(width, bool)
    chosen[np.random.default_rng(SEED + tree).permutation(width)[: max(1, round(params.feature_share * width))]] = True
    return chosen


class _Block(NamedTuple):
    """Rows of one task: bins[fold, feature, row], and outputs[i, row] of ``models[i]``."""

    models: list[int]
    label: np.ndarray
    fold: np.ndarray
    ids: np.ndarray
    bins: np.ndarray
    outputs: np.ndarray


BLOCK_FIELDS = {"id": np.int64, "label": np.float64, "fold": np.int32}
BLOCK_SCHEMA = "task int, id binary, label binary, fold binary, bins binary, outputs binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Binned rows as blocks of up to ``BLOCK_ROWS`` rows of a task, each column one array."""

    def block(task: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        bins = np.concatenate([np.frombuffer(b"".join(p.column("bins").to_pylist()), np.uint8).reshape(p.num_rows, -1) for p in parts])
        arrays = [rows[name].to_numpy().astype(kind).tobytes() for name, kind in BLOCK_FIELDS.items()]
        columns = [pa.array([value], pa.binary()) for value in (*arrays, np.ascontiguousarray(bins.T).tobytes(), b"")]
        return pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), *columns], ["task", *BLOCK_FIELDS, "bins", "outputs"])

    waiting: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        tasks = batch.column("task").to_numpy()
        for task in np.unique(tasks).tolist():
            own = batch.filter(pa.array(tasks == task))
            if sum(p.num_rows for p in waiting.get(task, [])) + own.num_rows > BLOCK_ROWS and task in waiting:
                yield block(task, waiting.pop(task))
            waiting.setdefault(task, []).append(own)
    for task, parts in waiting.items():
        yield block(task, parts)


def _blocks(batch: pa.RecordBatch, fits: list[Fit], width: int) -> Iterator[_Block]:
    """The blocks of a batch, with the outputs of all finished trees."""
    for i in range(batch.num_rows):
        task = batch.column("task")[i].as_py()
        ids, label, fold = (np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in BLOCK_FIELDS.items())
        models = [m for m, f in enumerate(fits) if f.task == task]
        bins = np.frombuffer(batch.column("bins")[i].as_buffer(), np.uint8).reshape(-1, width, len(ids))
        if len(bins) > 1:
            bins = np.concatenate([bins[:1], bins[1:] + bins[0]])
        out = np.frombuffer(batch.column("outputs")[i].as_py(), np.float64).reshape(-1, len(ids)).copy()
        if not len(out):
            out = np.repeat(np.array([[fits[m].base] for m in models]), len(ids), axis=1)
        for own, m in zip(out, models):
            for tree in fits[m].trees[fits[m].stored :]:
                own += tree[2][_leaf_of(tree, bins[max(fits[m].fold, 0)])]
        yield _Block(models, label, fold, ids, bins, out)


def _histograms(node: np.ndarray, nodes: int, bins: np.ndarray, weights: tuple[np.ndarray, ...]) -> np.ndarray:
    """Sums of each weight as [node, weight, feature, bin].

    Two features are counted at once, by the pair of their bins, which halves the passes over the rows.
    """
    out = np.zeros((nodes, len(weights), len(bins), BINS))
    start = node.astype(np.int64) * (BINS * BINS)
    for f in range(0, len(bins), 2):
        last = f + 1 == len(bins)
        at = start + bins[f] if last else start + (bins[f].astype(np.int16) * BINS + bins[f + 1])
        for w, weight in enumerate(weights):
            pairs = np.bincount(at, weight, nodes * BINS * BINS).reshape(nodes, BINS, BINS)
            if last:
                out[:, w, f] = pairs[:, 0]
            else:
                out[:, w, f], out[:, w, f + 1] = pairs.sum(axis=2), pairs.sum(axis=1)
    return out


def _level_sums(fits: list[Fit], growing: dict[int, tuple], width: int, tree: int, level: int):
    """A ``mapInArrow`` function: derivative sums of the task's rows by model and open node."""
    first = (1 << level) - 1

    def sums(batches):
        totals: dict[int, np.ndarray] = {}
        for rows in (rows for batch in batches for rows in _blocks(batch, fits, width)):
            for i, m in enumerate(rows.models):
                if m not in growing:
                    continue
                fit, own = fits[m], rows.bins[max(fits[m].fold, 0)]
                node = _leaf_of(growing[m], own) - first
                use = (rows.fold != fit.fold) & (node >= 0)
                if fit.params.row_share < 1:
                    use &= _share(rows.ids, tree) < fit.params.row_share
                g, h = (np.where(use, w, 0.0) for w in _derivatives(fit, rows.label, rows.outputs[i]))
                both = _histograms(np.maximum(node, 0), 1 << level, own, (g, h))
                totals[m] = totals[m] + both if m in totals else both
        for m, found in totals.items():
            filled = [i for i in range(len(found)) if found[i, 1].any()]
            columns = [pa.array([m] * len(filled), pa.int32()), pa.array(filled, pa.int32()), pa.array([found[i].astype(np.float32).tobytes() for i in filled], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["model", "node", "sums"])

    return sums


def _grow_level(rows: DataFrame, fits: list[Fit], growing: dict[int, tuple], width: int, tree: int, level: int) -> list:
    """The best split of every open node of every growing model."""

    def splits(batches):
        for (m, node), total in sums_by_key(batches, np.float32, np.float64):
            params, sums = settings[m], total.reshape(2, width, BINS)
            least = min(params.min_weight, MOST_LEAF_SHARE * (weights[m] or sums[1, 0].sum()))
            found = best_split(sums, params, least, _feature_choice(params, tree, width))
            yield pa.RecordBatch.from_pylist([dict(zip(names, (m, node, *found)))], schema)

    settings = {m: fits[m].params for m in growing}
    weights = {m: cover[0] for m, (_, _, _, cover, _) in growing.items()}
    names = ["model", "node", "feature", "bin", "gain", "left_g", "left_h", "right_g", "right_h"]
    schema = pa.schema([(n, pa.int32() if i < 4 else pa.float64()) for i, n in enumerate(names)])
    summed = rows.mapInArrow(_level_sums(fits, growing, width, tree, level), "model int, node int, sums binary")
    # sums of a node from all tasks stream through one task, one at a time
    summed = summed.repartition("model", "node").sortWithinPartitions("model", "node")
    return summed.mapInArrow(splits, ", ".join(f"{n} {'int' if i < 4 else 'double'}" for i, n in enumerate(names))).collect()


def _with_outputs(rows: DataFrame, fits: list[Fit], width: int) -> DataFrame:
    """The rows written anew with the outputs of all finished trees."""

    def update(batches):
        for batch in batches:
            outputs = [block.outputs.tobytes() for block in _blocks(batch, fits, width)]
            yield batch.set_column(batch.schema.get_field_index("outputs"), "outputs", pa.array(outputs, pa.binary()))

    return stored(rows.mapInArrow(update, rows.schema), "boosting_rows")


def binned(rows: DataFrame, prepare, edges: Sequence[list[np.ndarray]], task: int = 0) -> DataFrame:
    """``task, id, label, fold, bins, outputs`` of ``rows(id, label, fold, features)``.

    ``edges`` has the bins of each left-out fold. ``prepare(x, fold, g)`` gives
    the feature matrix as the models without fold g see it. Bins of later folds
    are kept as their distance to those of the first: most are equal, so the
    files stay small however many folds there are.
    """
    width = len(edges[0])

    def cut(batches):
        for batch in batches:
            x, fold = matrix(batch.column("features"), width), batch.column("fold").to_numpy()
            parts = np.zeros((len(x), len(edges), width), np.uint8)
            for g, cuts in enumerate(edges):
                seen = prepare(x, fold, g)
                for f, values in enumerate(cuts):
                    parts[:, g, f] = np.searchsorted(values, seen[:, f], "left")
            parts[:, 1:] -= parts[:, :1]
            columns = [pa.array(np.full(len(x), task), pa.int32()), *(batch.column(c) for c in ("id", "label", "fold"))]
            arrays = [*columns, pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([b""] * len(x), pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["task", "id", "label", "fold", "bins", "outputs"])

    return rows.mapInArrow(cut, "task int, id long, label double, fold int, bins binary, outputs binary")


def dealt(rows: DataFrame, n: int) -> DataFrame:
    """``n`` binned rows written as blocks for repeated reading, in parts that suit the cluster."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(min(cores, 1 + n // LEAST_ROWS_PER_TASK), n // ROWS_PER_TASK)
    return stored(rows.coalesce(parts).mapInArrow(_packed, BLOCK_SCHEMA), "boosting_rows")


def sample_features(rows: DataFrame, width: int, most: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and folds of about ``most`` rows, chosen by a hash of their ids."""
    share = min(1.0, most / max(rows.count(), 1))
    place = F.pmod(F.xxhash64(F.lit(SEED), F.col("id")), F.lit(1 << 20))
    table = rows.filter(place < int(share * (1 << 20)) + 1).select("id", "features", "fold").toArrow().sort_by("id")
    return matrix(table["features"].combine_chunks(), width), table["fold"].to_numpy()


def grow(rows: DataFrame, edges: dict[int, Sequence[list[np.ndarray]]], fits: list[Fit]) -> list[Ensemble]:
    """Grow all models together on :func:`dealt` rows: one job per tree level.

    ``edges[task][fold]`` are the bins for a model that leaves out a fold; one
    that learns from all rows takes the first.
    """
    width = len(edges[fits[0].task][0])
    for tree in range(max(f.params.trees for f in fits)):
        if tree and tree % REFRESH == 0:
            rows = _with_outputs(rows, fits, width)
            for f in fits:
                f.stored = len(f.trees)
        growing = {}
        for m, f in enumerate(fits):
            if tree < f.params.trees:
                size = (2 << f.params.depth) - 1
                growing[m] = (np.full(size, -1), np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.zeros(size))
        for level in range(max(fits[m].params.depth for m in growing)):
            open_models = {m: t for m, t in growing.items() if level < fits[m].params.depth}
            for r in _grow_level(rows, fits, open_models, width, tree, level):
                m, params = r["model"], fits[r["model"]].params
                feature, cut, value, cover, gain = growing[m]
                node = (1 << level) - 1 + r["node"]
                if level == 0:
                    g, h = r["left_g"] + r["right_g"], r["left_h"] + r["right_h"]
                    value[0], cover[0] = leaf_value(g, h, params), h
                if r["feature"] >= 0:
                    feature[node], cut[node], gain[node] = r["feature"], r["bin"], r["gain"]
                    for child, side in ((2 * node + 1, "left"), (2 * node + 2, "right")):
                        value[child], cover[child] = leaf_value(r[f"{side}_g"], r[f"{side}_h"], params), r[f"{side}_h"]
        for m, grown in growing.items():
            fits[m].trees.append(grown)
    for f in fits:
        f.stored = 0  # the caller's rows hold no outputs
    return [_ensemble(f, edges[f.task][max(f.fold, 0)]) for f in fits]


def _ensemble(fit: Fit, edges: list[np.ndarray]) -> Ensemble:
    feature, cut, value, cover, gain = (np.array(a) for a in zip(*fit.trees))
    threshold = np.zeros(feature.shape)
    for at in zip(*np.nonzero(feature >= 0)):
        threshold[at] = edges[feature[at]][cut[at]]
    return Ensemble(fit.base, fit.logistic, feature, threshold, value, cover, gain)


class Target(NamedTuple):
    """What a model learns: ``label`` on every one of ``rows(flight_id, features, ...)``."""

    rows: DataFrame
    label: Column
    logistic: bool
    params: TreeParams
    pos_weight: float = 1.0


def fit_together(targets: list[Target]) -> list[Ensemble]:
    """Fit one model per target, all in the same jobs."""
    tables, edges, fits, n_rows = [], {}, [], 0
    for task, t in enumerate(targets):
        rows = t.rows.select(F.col("flight_id").alias("id"), t.label.cast("double").alias("label"), F.lit(0).alias("fold"), "features")
        n, width, mean = rows.select(F.count("label"), F.max(F.size("features")), F.avg("label")).first()
        if not n:
            raise ValueError("a model needs training rows")
        edges[task] = [bin_edges(sample_features(rows, width)[0])]
        tables.append(binned(rows, lambda x, fold, g: x, edges[task], task))
        fits.append(Fit(t.params, t.logistic, task, base=0.0 if t.logistic else mean, pos_weight=t.pos_weight))
        n_rows += n
    return grow(dealt(reduce(DataFrame.unionByName, tables), n_rows), edges, fits)


def fit_one(train: DataFrame, label: Column, logistic: bool, params: TreeParams, pos_weight: float = 1.0) -> Ensemble:
    """Fit one model on every row of ``train(flight_id, features, ...)``."""
    return fit_together([Target(train, label, logistic, params, pos_weight)])[0]


def held_out_scores(rows: DataFrame, fits: list[Fit], width: int) -> DataFrame:
    """``model, fold, label, score``: every grown model's prediction for the rows of the fold it did not see."""

    def scores(batches):
        for own in (own for batch in batches for own in _blocks(batch, fits, width)):
            for i, m in enumerate(own.models):
                held = own.fold == fits[m].fold
                score = 1 / (1 + np.exp(-own.outputs[i, held])) if fits[m].logistic else own.outputs[i, held]
                columns = [pa.array(np.full(held.sum(), v), pa.int32()) for v in (m, fits[m].fold)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(own.label[held]), pa.array(score)], ["model", "fold", "label", "score"])

    return rows.mapInArrow(scores, "model int, fold int, label double, score double")


def scored(model: Ensemble, features: Column | str) -> Column:
    """The model's prediction for a ``features`` array."""

    @F.arrow_udf("double")
    def predicted(column: pa.Array) -> pa.Array:
        width = len(column[0]) if len(column) else 1
        return pa.array(model.predict(matrix(column, width)))

    return predicted(features)
