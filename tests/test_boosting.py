"""Boosted trees against plain code over the same rows, and what their penalties do."""

import os
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators import boosting
from contrail.operators.boosting import TreeParams


@pytest.fixture(scope="module")
def rows(spark):
    """A step of the first feature with noise; the second says nothing."""
    x = F.pmod(F.xxhash64("id"), F.lit(101)) / 10
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100)) / 100
    df = spark.range(3000).select(F.col("id").alias("flight_id"), x.alias("x"), noise.alias("noise"))
    return df.select("flight_id", F.array("x", noise_of("noise")).alias("features"), (3.0 * (F.col("x") > 6).cast("int") + F.col("noise")).alias("y")).cache()


def noise_of(column):
    return F.round(F.pmod(F.col(column) * 37, F.lit(1.0)), 3)


def best_stump(x, y, edges, l2):
    """Penalised gain of every split, by going through all of them."""
    g, found = y.mean() - y, []
    for f, cuts in enumerate(edges):
        for cut in cuts:
            left = x[:, f] <= cut
            if left.any() and not left.all():
                gain = sum(g[side].sum() ** 2 / (side.sum() + l2) for side in (left, ~left)) - g.sum() ** 2 / (len(g) + l2)
                found.append((gain, f, cut, -g[left].sum() / (left.sum() + l2), -g[~left].sum() / ((~left).sum() + l2)))
    return max(found)


def test_first_tree_is_the_best_stump(rows):
    params = TreeParams(trees=1, depth=1, step=1.0, l1=0.0, l2=5.0, min_weight=1.0)
    model = boosting.fit_one(rows, F.col("y"), False, params)
    table = rows.toPandas()
    x, y = np.vstack(table["features"]), table["y"].to_numpy()
    _, feature, cut, left, right = best_stump(x, y, boosting.bin_edges(x), 5.0)
    assert model.feature[0].tolist() == [feature, -1, -1] and np.isclose(model.threshold[0, 0], cut)
    assert np.allclose(model.value[0, 1:], [left, right], rtol=1e-4) and np.isclose(model.base, y.mean())


def test_passes_read_blocks_and_count_every_row(rows):
    """Each record holds many rows of a task, and sums over pairs of bins equal those over single bins."""
    table = rows.select(F.col("flight_id").alias("id"), F.col("y").alias("label"), F.lit(0).alias("fold"), "features")
    edges = [boosting.bin_edges(np.vstack(rows.toPandas()["features"]))]
    blocks = boosting.dealt(boosting.binned(table, lambda x, fold, g: x, edges), 3000).collect()
    assert len(blocks) <= 16 and sorted(i for b in blocks for i in np.frombuffer(b["id"], np.int64)) == list(range(3000))
    rng = np.random.default_rng(1)
    bins, node, weight = rng.integers(0, boosting.BINS, (3, 500)).astype(np.uint8), rng.integers(0, 4, 500), rng.random(500)
    expected = np.zeros((4, 3, boosting.BINS))
    for f in range(3):
        np.add.at(expected[:, f], (node, bins[f]), weight)
    assert np.allclose(boosting._histograms(node, 4, bins, (weight,))[:, 0], expected)


def test_bins_of_many_folds_take_little_space(spark):
    """Ten folds whose bins differ a little are stored in less than three times the space of one, and read back unchanged."""
    n, width, folds = 40_000, 4, 10
    features = F.array(*[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(10_007)).cast("double") for f in range(width)])
    table = spark.range(n).select("id", F.lit(1.0).alias("label"), (F.col("id") % folds).cast("int").alias("fold"), features.alias("features"))
    edges = [[np.linspace(300, 9700, boosting.BINS - 1) + g for _ in range(width)] for g in range(folds)]
    blocks = boosting.dealt(boosting.binned(table, lambda x, fold, g: x, edges), n)
    size = sum(os.path.getsize(urlparse(f).path) for f in blocks.inputFiles())
    single = boosting.dealt(boosting.binned(table, lambda x, fold, g: x, edges[:1]), n)
    assert size < 3 * sum(os.path.getsize(urlparse(f).path) for f in single.inputFiles())
    x = {r["id"]: r["features"] for r in table.filter("id < 500").collect()}
    fits = [boosting.Fit(TreeParams(), True, fold=g) for g in range(folds)]
    for batch in blocks.toArrow().to_batches():
        for block in boosting._blocks(batch, fits, width):
            for at in np.flatnonzero(block.ids < 500):
                expected = [[np.searchsorted(cuts, v) for cuts, v in zip(own, x[block.ids[at]])] for own in edges]
                assert block.bins[:, :, at].tolist() == expected


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_penalties_shrink_leaves(rows, penalty):
    sizes = []
    for strength in (0.0, 300.0, 3000.0):
        params = TreeParams(**{"trees": 1, "l1": 0.0, "l2": 0.0, "min_weight": 1.0, penalty: strength})
        model = boosting.fit_one(rows, F.col("y"), False, params)
        sizes.append(np.abs(model.value[0][model.feature[0] < 0]).max())
    assert sizes[0] > sizes[1] > sizes[2]
