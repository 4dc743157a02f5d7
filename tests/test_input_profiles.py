"""Profiles of model inputs against pandas over the same rows."""

import pytest

from contrail.plans import build, modeling
from contrail.schemas import FEATURE_ORDER


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return modeling.split_flights(spark, sf0001).toPandas()


def test_class_weights(spark, sf0001, split):
    train = split[split["split"] == "train"]
    operated = train[train["target_cancelled"] == 0]
    for r in modeling.class_weights(spark, sf0001).collect():
        label = train["target_cancelled"] if r["task"] == "cancelled" else operated["target_delayed"]
        positives, negatives = (label == 1).sum(), (label == 0).sum()
        assert (r["positives"], r["negatives"]) == (positives, negatives)
        assert r["pos_weight"] == pytest.approx(negatives / max(positives, 1))


def test_split_profile(spark, sf0001, split):
    labels = {"cancelled": "target_cancelled", "delayed": "target_delayed", "minutes": "target_delay_minutes"}
    rows = {r["task"]: r for r in modeling.split_profile(spark, sf0001).collect()}
    assert set(rows) == set(labels)
    for task, label in labels.items():
        own = split if task == "cancelled" else split[split["target_cancelled"] == 0]
        train = own[own["split"] == "train"]
        assert (rows[task]["train_rows"], rows[task]["test_rows"]) == (len(train), len(own) - len(train))
        assert rows[task]["train_mean"] == pytest.approx(train[label].mean())


def test_null_profile(spark, sf0001):
    missing = build.training_feature_table(spark, sf0001).toPandas()[FEATURE_ORDER].isna().sum()
    rows = {r["column"]: r["nulls"] for r in build.null_profile(spark, sf0001).collect()}
    assert rows == {**missing.to_dict(), "__total__": missing.sum()}
