"""Calibrated scores, drift of served features, causes and the test over time, against plain code."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.calibration import calibrate
from contrail.operators.drift import feature_drift
from contrail.plans import build, build_sql, monitoring
from tests.oracle import assert_same


def best_fit(points):
    """Isotonic regression by its definition: the largest of the smallest means around each score."""
    scores = sorted({s for s, _ in points})
    label = defaultdict(list)
    for s, y in points:
        label[s].append(y)
    n, total = (np.cumsum([0, *(f(label[s]) for s in scores)]) for f in (len, sum))
    return {
        s: max(min((total[b] - total[a]) / (n[b] - n[a]) for b in range(i + 1, len(n))) for a in range(i + 1))
        for i, s in enumerate(scores)
    }


def test_calibrated_scores_fit_best(spark):
    rng = random.Random(3)
    rows = [("a", 0.1, 1), ("a", 0.2, 0), ("a", 0.3, 1), ("b", None, 1), ("b", float("nan"), 1), ("b", 0.5, None), ("b", 0.5, 0)]
    rows += [("c", s, int(rng.random() < s**2)) for s in (round(rng.random(), 2) for _ in range(900))]
    got = calibrate(spark.createDataFrame(rows, "model string, p double, y int"), ["model"], "y", "p").collect()
    for model in "abc":
        known = [(s, y) for m, s, y in rows if m == model and s is not None and s == s and y is not None]
        found = {r["score"]: r["calibrated"] for r in got if r["model"] == model}
        assert found == pytest.approx(best_fit(known))
    assert [r["calibrated"] for r in sorted(got, key=lambda r: r["score"]) if r["model"] == "a"] == [0.5, 0.5, 1.0]


def test_logged_scores_are_calibrated(spark, sf0001):
    rows = monitoring.recalibrate_scores(spark, sf0001).collect()
    scored = monitoring.scores_with_outcomes(spark, sf0001)
    for version in {r["model_version"] for r in rows}:
        own = sorted((r for r in rows if r["model_version"] == version and r["task"] == "cancelled"), key=lambda r: r["score"])
        hits = scored.filter((F.col("model_version") == version) & F.col("cancel_probability").isNotNull()).agg(F.sum("target_cancelled")).first()[0]
        assert sum(r["n"] * r["calibrated"] for r in own) == pytest.approx(hits)
        assert all(a["calibrated"] <= b["calibrated"] for a, b in zip(own, own[1:]))


def test_drift_of_small_tables(spark):
    day, nan = dt.date(2025, 3, 3), float("nan")
    served = spark.createDataFrame([(day, x, w, None) for x, w in [(1.0, "A"), (1.0, "B"), (2.0, "A"), (3.0, "B"), (None, None), (nan, None)]], "day date, x double, w string, none double")
    training = spark.createDataFrame([(2.0, "A", 1.0), (3.0, "A", 1.0), (nan, None, 1.0)], "x double, w string, none double")
    rows = {r["feature"]: r for r in feature_drift(served, training, ["x", "none"], ["w"], F.col("day")).collect()}
    x = rows["x"]
    assert (x["n"], x["drift"], x["served_mean"], x["train_mean"]) == (6, 0.5, 1.75, 2.5)
    assert x["null_share"] == pytest.approx(1 / 3) and x["train_null_share"] == pytest.approx(1 / 3)
    assert rows["w"]["drift"] == 0.5 and rows["w"]["served_mean"] is None
    assert rows["none"]["drift"] is None and rows["none"]["null_share"] == 1


def test_causes(spark, sf0001, odd):
    for root in (sf0001, odd):
        assert_same(build.disruption_cause_report(spark, root), build_sql.DISRUPTION_CAUSE_REPORT_SQL, root)
