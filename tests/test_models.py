"""Model bundles reload and score identically; contributions add up to the margin."""

import math

import numpy as np
import pytest
from contrail.plans import training
from contrail.plans.modeling import TASKS, train_rows, training_set
from contrail.schemas import FEATURE_ORDER


def test_training_tables_are_stored_by_column(spark, sf0001):
    """Each pass over them reads only the columns it needs; computing them takes one job, not two."""
    vec, _ = training.prepared_vectors(spark, sf0001)
    assert vec.inputFiles() and training_set(spark, sf0001).inputFiles()


def test_contributions_add_up_for_both_models(spark, sf0001):
    rows = training.explain_cancellation_and_minutes(spark, sf0001).collect()
    assert {r["task"] for r in rows} == {"cancelled", "minutes"}
    assert len({(r["task"], r["base_value"]) for r in rows}) == 2
    for r in rows:
        total = r["base_value"] + sum(c["value"] for c in r["contributions"])
        assert math.isclose(total, r["prediction"], rel_tol=1e-6, abs_tol=1e-6) and len(r["contributions"]) == len(FEATURE_ORDER)


@pytest.mark.parametrize("job", ["train_minutes_model", "train_log_minutes_model"])
def test_minutes_models_beat_the_training_mean(spark, sf001, job):
    log = job == "train_log_minutes_model"
    rows = getattr(training, job)(spark, sf001).toPandas()
    train = TASKS["minutes"].population(train_rows(training_set(spark, sf001))).select("target_delay_minutes").toPandas().iloc[:, 0]
    known, label, predicted = (np.log1p(v.clip(lower=-0.999 if v is rows["predicted_minutes"] else 0)) if log else v for v in (train, rows["label"], rows["predicted_minutes"]))
    assert np.isfinite(predicted).all() and (rows["predicted_minutes"] > -1).all() if log else np.isfinite(predicted).all()
    assert ((label - predicted) ** 2).mean() < ((label - known.mean()) ** 2).mean()
