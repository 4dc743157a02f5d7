"""Exact, reproducible splits, folds, samples and sequence numbers."""

import math

from pyspark.sql import functions as F

from contrail.operators import sampling


def frame(spark, n, positives):
    rows = [(i * 7 + 3, 1 if i < positives else 0, f"2024-01-{(i % 28) + 1:02d}" if i % 13 else None) for i in range(n)]
    return spark.createDataFrame(rows, "flight_id long, y int, FlightDate string")


def test_split_quotas_and_partition_independence(spark):
    df = frame(spark, 3001, 97)
    a = sampling.stratified_split(df, "y").select("flight_id", "split")
    b = sampling.stratified_split(df.repartition(5, "FlightDate"), "y").select("flight_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["y"], r["split"]): r["n"] for r in sampling.stratified_split(df, "y").groupBy("y", "split").agg(F.count("*").alias("n")).collect()}
    test_total = counts.get((0, "test"), 0) + counts.get((1, "test"), 0)
    assert test_total == math.ceil(0.2 * 3001)
    assert abs(counts[(1, "test")] - 0.2 * 97) <= 1
    assert abs(counts[(0, "test")] - 0.2 * 2904) <= 1


def test_folds_balanced_within_strata(spark):
    df = frame(spark, 1234, 150)
    folds = sampling.stratified_folds(df, F.col("y"), 10)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        s = [r["count"] for r in sizes if r["y"] == y]
        assert len(s) == 10 and max(s) - min(s) <= 1
    assert folds.count() == 1234


def test_subsample_exact(spark):
    df = frame(spark, 2000, 300)
    picked = sampling.subsample(df, 500, "y")
    assert picked.count() == 500 and picked.select("flight_id").distinct().count() == 500
    pos = picked.filter("y = 1").count()
    assert abs(pos - 500 * 300 / 2000) <= 1
    assert sampling.subsample(df, 5000, "y").count() == 2000
    assert sampling.subsample(df, 77, None).count() == 77


def test_sequence_numbers(spark):
    df = frame(spark, 777, 0)
    seq = sampling.sequence_numbers(df).collect()
    assert sorted(r["seq"] for r in seq) == list(range(1, 778))
    ordered = sorted(seq, key=lambda r: (r["FlightDate"] is None, r["FlightDate"] or "", r["flight_id"]))
    assert [r["seq"] for r in ordered] == list(range(1, 778))
