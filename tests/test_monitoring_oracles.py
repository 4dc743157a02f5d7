"""Score-log jobs agree with the reference SQL at sf0.01 and on the odd tables."""

import pytest

from contrail.plans import monitoring as m
from contrail.plans import monitoring_sql as q
from tests.oracle import assert_same

CASES = [
    (m.roc_auc, q.ROC_AUC_SQL),
    (m.classification_report, q.CLASSIFICATION_REPORT_SQL),
    (m.fold_summary, q.FOLD_SUMMARY_SQL),
    (m.logged_score_auc, q.LOGGED_SCORE_AUC_SQL),
    (m.score_calibration_bins, q.SCORE_CALIBRATION_BINS_SQL),
    (m.top_factors, q.TOP_FACTORS_SQL),
    (m.label_factors, q.LABEL_FACTORS_SQL),
    (m.global_importance, q.GLOBAL_IMPORTANCE_SQL),
    (m.risk_badges, q.RISK_BADGES_SQL),
    (m.risk_narratives, q.RISK_NARRATIVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)
