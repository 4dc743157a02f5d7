"""The nearest-time join against a brute-force search on rows built here."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from contrail.operators import asof
from contrail.operators.asof import asof_nearest
from contrail.plans.dataset import labelled_from_observations

BASE = dt.datetime(2024, 3, 9, 0, 0)


def brute(probes, obs, tol):
    out = {}
    for pid, key, p in probes:
        best = None
        if p is not None:
            for k, t, v in obs:
                if k != key:
                    continue
                d = abs((t - p).total_seconds())
                if tol is not None and d > tol:
                    continue
                if best is None or (d, t) < (best[0], best[1]):
                    best = (d, t, v)
        out[pid] = None if best is None else (best[1], best[2])
    return out


def run(spark, probes, obs, tol, bucket=3600):
    left = spark.createDataFrame(probes, "pid long, key string, probe timestamp_ntz")
    right = spark.createDataFrame(obs, "key string, t timestamp_ntz, v double")
    joined = asof_nearest(left, right, "key", "probe", "key", "t", ["v"], tolerance_seconds=tol, bucket_seconds=bucket)
    rows = joined.collect()
    assert len(rows) == len(probes)
    return {r["pid"]: (None if r["t"] is None else (r["t"], r["v"])) for r in rows}


def test_worked_examples(spark):
    obs = [("X", BASE.replace(hour=10), 1.0), ("X", BASE.replace(hour=11), 2.0)]
    probes = [(1, "X", BASE.replace(hour=10, minute=30)), (2, "X", BASE.replace(hour=10, minute=31)),
              (3, "X", BASE.replace(hour=6, minute=59)), (4, "X", BASE.replace(hour=7)),
              (5, "X", BASE.replace(hour=14)), (6, "X", BASE.replace(hour=14, minute=1)),
              (7, "X", None), (8, "Y", BASE.replace(hour=10))]
    got = run(spark, probes, obs, 3 * 3600)
    assert got == {1: (obs[0][1], 1.0), 2: (obs[1][1], 2.0), 3: None, 4: (obs[0][1], 1.0),
                   5: (obs[1][1], 2.0), 6: None, 7: None, 8: None}


def test_random_against_brute_force_with_day_edges(spark):
    rng = random.Random(7)
    obs, seen = [], set()
    for key in ("A", "B", "C"):
        for _ in range(60):
            t = BASE + dt.timedelta(hours=rng.randint(0, 96))
            if (key, t) not in seen:
                seen.add((key, t))
                obs.append((key, t, rng.random()))
    probes = [(i, rng.choice("ABCD"), BASE + dt.timedelta(minutes=rng.randint(-300, 97 * 60))) for i in range(400)]
    probes += [(1000 + i, "A", t + dt.timedelta(minutes=30)) for i, (_, t, _) in enumerate(obs[:20])]
    for tol, bucket in ((3 * 3600, 3600), (3 * 3600, 3 * 3600), (3 * 3600, 7 * 3600), (None, 86_400)):
        assert run(spark, probes, obs, tol, bucket) == brute(probes, obs, tol)


def test_many_edges_are_copied_instead_of_broadcast(spark, monkeypatch):
    monkeypatch.setattr(asof, "MAX_EDGE_ROWS", 0)
    obs = [(k, BASE + dt.timedelta(hours=h), None if h == 5 else float(h)) for k in "AB" for h in (1, 3, 5)]
    probes = [(i, "ABC"[i % 3], BASE + dt.timedelta(minutes=20 * i - 600)) for i in range(90)] + [(99, "A", None)]
    assert run(spark, probes, obs, None, 86_400) == brute(probes, obs, None)


def test_probes_beyond_the_last_observation_of_one_key_spread(spark, monkeypatch):
    monkeypatch.setattr(asof, "MAX_EDGE_ROWS", 0)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan alone must spread them
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(4000).select(F.col("id").alias("pid"), F.lit("X").alias("key"), F.lit(BASE + dt.timedelta(days=30)).alias("probe"))
        right = spark.createDataFrame([("X", BASE, 1.0), ("X", BASE + dt.timedelta(hours=1), 2.0)], "key string, t timestamp_ntz, v double")
        joined = asof_nearest(left, right, "key", "probe", "key", "t", ["v"], tolerance_seconds=None)
        sizes = [r["count"] for r in joined.filter("v = 2").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and len(sizes) == 16 and max(sizes) < 500


def test_flights_move_once_to_meet_the_weather_of_both_ends(spark):
    # Made up for the test: each observation's temperature is its hour since March 1st.
    start = dt.datetime(2024, 3, 1)
    obs = spark.createDataFrame([(a, start + dt.timedelta(hours=h), float(h)) for a in "XY" for h in range(0, 49, 2)],
                                "airport string, time timestamp_ntz, temperature_2m double")
    flights = spark.createDataFrame(
        [(1, "2024-03-01", "2400", "0000", "X", "Y"), (2, "2024-03-02", "0000", "2400", "X", "Y"), (3, "2024-03-01", "2259", "2300", "Y", "X"),
         (4, "2024-03-01", "2301", "0101", "X", "X"), (5, "no date", "1000", "1100", "X", "Y"), (6, None, "1000", "1100", "X", "Y"),
         (7, "2024-03-04", "0100", "0500", "X", "Y"), (8, "2024-02-29", "2100", "2400", "Y", "X"), (9, "2024-03-02", "0900", "1000", "Z", None)],
        "flight_id long, FlightDate string, CRSDepTime string, CRSArrTime string, Origin string, Dest string",
    ).withColumns({"Cancelled": F.lit(0.0), "ArrDelay": F.lit(0.0), "ArrDel15": F.lit(0.0)})
    labelled = labelled_from_observations(flights, obs, measures=("temperature_2m",))
    got = {r["flight_id"]: (r["origin_wx_temperature_2m"], r["dest_wx_temperature_2m"]) for r in labelled.collect()}
    none = (None, None)
    assert got == {1: (24, 0), 2: (24, 48), 3: (22, 22), 4: (24, 2), 5: none, 6: none, 7: none, 8: (0, 0), 9: none}
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    dealt_by = set(re.findall(r"Exchange hashpartitioning\((\w+)#[^,]*, (\w+)", plan))
    assert not [keys for keys in dealt_by if "_pb" in keys or "_lkey" in keys]
