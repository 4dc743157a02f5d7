"""Date split and sequence numbers agree with the reference SQL at sf0.01 and on the odd tables."""

import pytest

from contrail.plans import modeling as m
from tests.oracle import assert_same

CASES = [
    (m.temporal_split, m.TEMPORAL_SPLIT_SQL),
    (m.assign_flight_sequence, m.ASSIGN_FLIGHT_SEQUENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, root)
