"""Labelled-dataset jobs agree with the reference SQL at sf0.01 and on the odd tables."""

import pytest

from contrail.plans import build
from contrail.plans import build_sql as q
from contrail.plans.dataset import build_labelled_dataset
from tests.oracle import assert_same

CASES = [
    (build_labelled_dataset, q.LABELLED_DATASET_SQL),
    (build.dataset_summary, q.DATASET_SUMMARY_SQL),
    (build.weather_match_rate, q.WEATHER_MATCH_RATE_SQL),
    (build.build_report_by_month, q.REPORT_BY_MONTH_SQL),
    (build.airport_disruption_rates, q.AIRPORT_DISRUPTION_RATES_SQL),
    (build.carrier_disruption_rates, q.CARRIER_DISRUPTION_RATES_SQL),
    (build.cohort_rates, q.COHORT_RATES_SQL),
    (build.regression_metrics, q.REGRESSION_METRICS_SQL),
    (build.segment_errors, q.SEGMENT_ERRORS_SQL),
    (build.weather_disruption_profile, q.WEATHER_DISRUPTION_PROFILE_SQL),
    (build.scheduled_timestamps, q.SCHEDULED_TIMESTAMPS_SQL),
    (build.asof_origin_weather, q.ASOF_ORIGIN_WEATHER_SQL),
    (build.conform_weather_columns, q.CONFORM_WEATHER_COLUMNS_SQL),
    (build.derive_labels, q.DERIVE_LABELS_SQL),
    (build.operated_cohort, q.OPERATED_COHORT_SQL),
    (build.clock_features, q.CLOCK_FEATURES_SQL),
    (build.calendar_features, q.CALENDAR_FEATURES_SQL),
    (build.time_blocks, q.TIME_BLOCKS_SQL),
    (build.weather_features, q.WEATHER_FEATURES_SQL),
    (build.flag_holidays, q.FLAG_HOLIDAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)
