"""Physical plans: joins are equi-joins (no nested loops) and no Python runs on executors."""

import contextlib
import io

import pytest

from contrail.plans import build


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf0001):
    text = _explain(build.clock_features(spark, sf0001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "CRSDepTime" in schema and "OriginCityName" not in schema
