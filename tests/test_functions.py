"""Column functions and small operators on rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions.clocks import clock_minutes, hhmm_number, iso_date
from contrail.operators.medians import medians_without_each_fold
from contrail.operators import  preprocessing as prep
from contrail.operators.features import clock_columns
from contrail.operators.schedule import schedule_columns


def test_scheduled_timestamps(spark):
    rows = [("2024-12-31", c) for c in ["5", "2359", "2400", "1275", "2401", "-5", "x", None, "0005", " 930 "]]
    rows += [("2024-02-30", "1200"), ("2024/03/05", "1200"), ("", "1200"), (None, "1200")]
    df = spark.createDataFrame(rows, "FlightDate string, CRSDepTime string").withColumn("CRSArrTime", F.col("CRSDepTime"))
    got = [r["dep_ts"] for r in df.withColumns(schedule_columns()).collect()]
    day = dt.datetime(2024, 12, 31)
    assert got[:10] == [
        day + dt.timedelta(minutes=5), day.replace(hour=23, minute=59), dt.datetime(2025, 1, 1),
        None, None, None, None, None, day + dt.timedelta(minutes=5), day.replace(hour=9, minute=30),
    ]
    assert got[10:] == [None] * 4


def test_clock_features_clip_but_keep_nulls(spark):
    df = spark.createDataFrame([("2400", "0005"), ("1275", None), ("x", "2359")], "CRSDepTime string, CRSArrTime string")
    got = [tuple(r) for r in df.withColumns(clock_columns()).select("dep_hour", "dep_minute", "arr_hour").collect()]
    assert got == [(23, 0, 0), (12, 59, None), (None, None, 23)]


def test_parsers(spark):
    df = spark.createDataFrame([("2024-02-29", "0930"), ("2023-02-29", "12:30"), ("2024-3-05", "")], "d string, c string")
    got = df.select(iso_date(F.col("d")), hhmm_number(F.col("c")), clock_minutes(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 2, 29), 930, 570), (None, None, None), (None, None, None)]


def test_median_scale_ordinal_target(spark):
    train = spark.createDataFrame([(1.0, "B"), (2.0, "A"), (3.0, None), (10.0, "B"), (None, "A")], "x double, c string")
    medians = prep.fit_medians(train, ["x"])
    assert medians == {"x": 2.5}
    stats = prep.fit_scaler(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    assert stats == {"x": (2.0, 1.0)}
    flat = prep.fit_scaler(spark.createDataFrame([(4.0,), (4.0,)], "x double"), ["x"])
    assert flat == {"x": (4.0, 1.0)}
    mapping = prep.fit_ordinal(spark.createDataFrame([("B",), ("A",)], "c string"), ["c"])
    apply_to = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None)], "i int, c string")
    coded = prep.ordinal_encode(apply_to, mapping, ["c"]).orderBy("i").collect()
    assert [r["c"] for r in coded] == [0, 1, -1, -1]


def test_target_encoding_weight(spark):
    rows = [("a", 1.0 if i < 10 else 0.0) for i in range(20)] + [("b", 0.0)] * 180
    train = spark.createDataFrame(rows, "c string, y double")
    enc = prep.fit_target_encoders(train, ["c"], {"t": (F.lit(True), F.col("y"))})
    prior = 10 / 200
    a = enc.filter("value = 'a'").first()["te_t"]
    assert a == pytest.approx(0.5 * 0.5 + 0.5 * prior)
    out = prep.target_encode(spark.createDataFrame([("z",), (None,)], "c string"), enc, ["c"], ["t"], {"t": prior})
    assert [r["c_te_t"] for r in out.collect()] == [pytest.approx(prior)] * 2


def test_weather_flags_by_profile(spark):
    from contrail.operators.features import weather_features

    df = spark.createDataFrame(
        [(85.0, 10000.0, 0.2, None, 49.0), (None, None, None, None, 50.0), (90.0, 20000.0, 0.0, 0.0, 95.0)],
        "cloud_cover_low double, visibility double, rain double, snowfall double, weather_code double",
    ).withColumn("temperature_2m", F.lit(None).cast("double")).withColumn("dew_point_2m", F.lit(None).cast("double"))
    got = weather_features(df).select(
        "low_ceiling", "low_vis", "total_precip", "low_ceiling_serving", "low_vis_serving", "total_precip_serving",
        "adverse_wx", "tstorm",
    ).collect()
    assert [tuple(r) for r in got] == [
        (0, 1, None, 1, 0, 0.2, 0, 0),
        (0, 0, None, 0, 0, 0.0, 1, 0),
        (1, 0, 0.0, 1, 0, 0.0, 1, 1),
    ]


def test_holiday_windows(spark):
    import datetime as dt

    from contrail.operators.features import flag_holidays

    cal = spark.createDataFrame(
        [(dt.date(2024, 6, 19), "training"), (dt.date(2024, 11, 28), "training"), (dt.date(2024, 11, 29), "training"),
         (dt.date(2024, 11, 28), "serving")],
        "holiday date, profile string",
    )
    flights = spark.createDataFrame(
        [(1, "2024-06-19"), (2, "2024-11-28"), (3, "2024-11-30"), (4, "2024-07-01"), (5, None)],
        "flight_id long, FlightDate string",
    )
    got = sorted(tuple(r) for r in flag_holidays(flights, cal).select("flight_id", "is_holiday", "is_holiday_serving").collect())
    assert got == [(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 0, 0), (5, 0, 0)]


def test_medians_are_exact_over_many_value_ranges(spark):
    rows = spark.range(5000).select(
        (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 7).alias("many"), (F.col("id") % 2).alias("two"), F.lit(None).cast("double").alias("none"),
        F.when(F.col("id") % 3 == 0, F.lit(float("nan"))).otherwise(-F.col("id")).alias("gaps"),
    )
    expect = rows.agg(F.median("many"), F.median("two"), F.median(F.when(~F.isnan("gaps"), F.col("gaps")))).first()
    assert prep.fit_medians(rows, rows.columns) == {"many": expect[0], "two": expect[1], "none": 0.0, "gaps": expect[2]}


def test_medians_without_each_fold(spark):
    rows = spark.range(700).select((F.pmod(F.xxhash64("id"), F.lit(999)) - 500.0).alias("x"), F.when(F.col("id") % 7 == 0, 1e300).alias("rare"), (F.col("id") % 3).alias("fold"))
    found = medians_without_each_fold(rows, F.array("x", "rare", F.lit(None).cast("double")), 3, F.col("fold"), 3)
    for g in range(3):
        assert found[g].tolist() == [*rows.filter(F.col("fold") != g).agg(F.median("x"), F.median("rare")).first(), 0.0]


def test_medians_read_the_rows_a_few_times(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(120_000).select((F.pmod(F.xxhash64("id"), F.lit(10**9)) / 7).alias("x"))
    expect = rows.agg(F.median("x")).first()[0]
    assert prep.fit_medians(rows.mapInArrow(seen, "x double"), ["x"]) == {"x": expect}
    assert read.value <= 4 * 120_000
