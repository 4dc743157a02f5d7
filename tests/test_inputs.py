"""Inputs as they land: a misspelt column, holidays of scoring dates, days of pulls, and narrow scans."""

import datetime as dt
from contrail.plans import build
from contrail.sources.tables import read_weather


def test_misspelt_visibility_is_kept(spark, sf0001, tmp_path):
    weather = read_weather(spark, sf0001)
    weather.withColumnRenamed("visibility", "visibilityl").write.parquet(f"{tmp_path}/weather.parquet")
    expected = build.conform_weather_columns(spark, sf0001).filter("origin_wx_visibility is not null").count()
    assert expected > 0
    assert build.conform_weather_columns(spark, str(tmp_path)).filter("origin_wx_visibility is not null").count() == expected


def test_reports_read_only_their_columns(spark, sf0001):
    plan = build.build_report_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TailNumber" not in plan and "wind_speed_10m" not in plan and "DOT_ID_Reporting_Airline" not in plan
