"""Stores that are written in several runs end up exactly like a single full run."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from contrail.operators.weather import current_observations
from contrail.plans.dataset import build_labelled_dataset
from contrail.session import fresh_dir
from contrail.sources import export, weather_store
from contrail.sources.tables import read_table


def scratch() -> str:
    return fresh_dir(SparkSession.getActiveSession(), "tests")


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_weather_merge_is_order_free_and_idempotent(spark, odd):
    pulls = read_table(spark, odd, "weather")
    day = F.dayofmonth("fetched_at") % 3
    batches = [pulls.filter(day == k) for k in range(3)]
    a, b = scratch(), scratch()
    for batch in batches:
        weather_store.merge_weather(spark, batch, a)
    for batch in reversed(batches):
        weather_store.merge_weather(spark, batch, b)
    weather_store.merge_weather(spark, batches[1], b)
    expected = rows(current_observations(pulls))
    assert rows(weather_store.weather_store_rows(spark, a)) == expected
    assert rows(weather_store.weather_store_rows(spark, b)) == expected


def test_csv_export_round_trip(spark, odd):
    ds = build_labelled_dataset(spark, odd)
    path = scratch() + "/csv"
    export.export_csv(ds, path)
    back = export.read_exported_csv(spark, path, ds.schema)
    assert rows(back) == rows(ds)


class Stopped(Exception):
    """Stands for a run that ends before its log is written."""


def test_weather_merge_never_touches_stored_files(spark, odd, tmp_path):
    pulls = read_table(spark, odd, "weather")
    store = tmp_path / "weather"
    weather_store.merge_weather(spark, pulls, str(store))
    stored = {f: f.stat().st_mtime_ns for f in store.rglob("*.parquet")}
    weather_store.merge_weather(spark, pulls, str(store))
    assert stored and all(f.stat().st_mtime_ns == at for f, at in stored.items())
    assert rows(weather_store.weather_store_rows(spark, str(store))) == rows(current_observations(pulls))
