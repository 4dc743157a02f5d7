"""Aggregate reports over the labelled dataset and landed flights.

Every report is a single aggregation (map-side partial aggregates, one small
shuffle on the grouping keys); none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clocks import iso_date
from contrail.functions.weather import ADVERSE_CODE, nan_to_null
from contrail.schemas import DEST_PREFIX, ORIGIN_PREFIX


def _tc() -> Column:
    return F.col("target_cancelled")


def _td() -> Column:
    return F.col("target_delayed")


def _tm() -> Column:
    return F.col("target_delay_minutes")


def _operated() -> Column:
    return F.col("target_cancelled") == 0


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def dataset_summary(ds: DataFrame) -> DataFrame:
    """One row: size, label counts and shares of all rows, mean positive delay, variety, dates."""
    day = iso_date(F.col("FlightDate"))
    agg = ds.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_tc()).cast("long").alias("cancelled"),
        F.sum(_td()).cast("long").alias("delayed"),
        F.coalesce(F.avg(F.when(_tm() > 0, _tm())), F.lit(0.0)).alias("mean_delay_minutes"),
        F.count_distinct(F.col("Reporting_Airline")).alias("carriers"),
        F.count_distinct(F.col("Origin")).alias("origins"),
        F.count_distinct(F.col("Dest")).alias("destinations"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    return agg.select(
        "rows",
        F.coalesce(F.col("cancelled"), F.lit(0)).alias("cancelled"),
        pct(F.col("cancelled"), F.col("rows")).alias("cancel_pct"),
        F.coalesce(F.col("delayed"), F.lit(0)).alias("delayed"),
        pct(F.col("delayed"), F.col("rows")).alias("delay_pct"),
        "mean_delay_minutes",
        "carriers",
        "origins",
        "destinations",
        "first_date",
        "last_date",
    )


def weather_match_rate(ds: DataFrame) -> DataFrame:
    """Share of rows with a known temperature at the origin and at the destination."""
    return ds.agg(
        F.count(F.lit(1)).alias("rows"),
        pct(F.count("origin_wx_temperature_2m"), F.count(F.lit(1))).alias("origin_match_pct"),
        pct(F.count("dest_wx_temperature_2m"), F.count(F.lit(1))).alias("dest_match_pct"),
    )


def report_by_month(ds: DataFrame) -> DataFrame:
    """Per source Month: rows, cancelled, delayed, their shares and weather match shares."""
    n = F.count(F.lit(1))
    return ds.groupBy("Month").agg(
        n.alias("rows"),
        F.sum(_tc()).cast("long").alias("cancelled"),
        F.sum(_td()).cast("long").alias("delayed"),
        pct(F.sum(_tc()), n).alias("cancel_pct"),
        pct(F.sum(_td()), n).alias("delay_pct"),
        pct(F.count("origin_wx_temperature_2m"), n).alias("origin_match_pct"),
        pct(F.count("dest_wx_temperature_2m"), n).alias("dest_match_pct"),
    )


def cohort_rates(labelled: DataFrame) -> DataFrame:
    """Label rates per model population: cancellations over all, delays over operated flights."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_operated()).alias("operated"),
        F.avg(_tc().cast("double")).alias("cancel_rate"),
        F.avg(F.when(_operated(), _td().cast("double"))).alias("delay_rate"),
        F.avg(F.when(_operated() & (_td() == 1), _tm())).alias("mean_late_minutes"),
    )


def disruption_rates() -> list[Column]:
    """Common aggregates: flights, cancellation rate, delay rate among operated flights."""
    return [
        F.count(F.lit(1)).alias("flights"),
        F.avg(_tc().cast("double")).alias("cancel_rate"),
        F.avg(F.when(_operated(), _td().cast("double"))).alias("delay_rate"),
    ]


def airport_disruption_rates(ds: DataFrame) -> DataFrame:
    """Per (Origin, Month): flights, cancel and delay rates, share with known origin weather."""
    return (
        ds.filter(F.col("Origin").isNotNull())
        .groupBy("Origin", "Month")
        .agg(
            *disruption_rates(),
            pct(F.count("origin_wx_temperature_2m"), F.count(F.lit(1))).alias("origin_match_pct"),
        )
    )


def carrier_disruption_rates(labelled: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per (carrier, Month): flights, rates and mean arrival delay, with the carrier's name.

    The name lookup joins after aggregation, so the join input is bounded by
    carriers x months regardless of flight volume.
    """
    arr = nan_to_null(F.col("ArrDelay"))
    per = labelled.groupBy("Reporting_Airline", "Month").agg(
        *disruption_rates(),
        F.avg(F.when(_operated(), arr)).alias("mean_arr_delay"),
    )
    names = carriers.select(F.col("code").alias("_code"), F.col("name").alias("carrier_name"))
    out = per.join(names, per["Reporting_Airline"] == names["_code"], "left")
    return out.select(
        "Reporting_Airline", "Month", "carrier_name", "flights", "cancel_rate", "delay_rate", "mean_arr_delay"
    )


def approx_summary(labelled: DataFrame, rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Route variety and the arrival-delay tail with sketches (HyperLogLog++, GK quantiles)."""
    o, d = F.col("Origin"), F.col("Dest")
    carrier, number = F.col("Reporting_Airline"), F.col("Flight_Number_Reporting_Airline")
    arr = nan_to_null(F.col("ArrDelay"))
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(o.isNotNull() & d.isNotNull(), F.struct(o, d)), rsd).alias(
            "approx_routes"
        ),
        F.approx_count_distinct(
            F.when(carrier.isNotNull() & number.isNotNull(), F.struct(carrier, number)), rsd
        ).alias("approx_flight_numbers"),
        F.percentile_approx(F.when(_operated(), arr), 0.95, accuracy).alias("approx_p95_arr_delay"),
    )


def _delay_pairs(labelled: DataFrame) -> DataFrame:
    actual, predicted = nan_to_null(F.col("ArrDelay")), nan_to_null(F.col("DepDelay"))
    return labelled.filter(_operated() & actual.isNotNull() & predicted.isNotNull()).select(
        actual.alias("actual"), predicted.alias("predicted")
    )


def regression_metrics(scored: DataFrame, n_features: int = 1) -> DataFrame:
    """MAE, RMSE, R squared and adjusted R squared of ``predicted`` against ``actual``."""
    err = F.col("actual") - F.col("predicted")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))
    adj = F.lit(1.0) - F.try_divide((F.lit(1.0) - F.col("r2")) * (F.col("n") - 1), F.col("n") - n_features - 1)
    return (
        agg.withColumn("r2", F.when(F.col("_sst") != 0, r2))
        .withColumn("adj_r2", F.when(F.col("n") - n_features - 1 != 0, adj))
        .select("n", "mae", "rmse", "r2", "adj_r2")
    )


#: Name of each cause, its cancellation code, and the column with the minutes it delayed a flight.
CAUSES = [
    ("carrier", "A", "CarrierDelay"),
    ("weather", "B", "WeatherDelay"),
    ("system", "C", "NASDelay"),
    ("security", "D", "SecurityDelay"),
    ("late aircraft", None, "LateAircraftDelay"),
]


def disruption_causes(ds: DataFrame) -> DataFrame:
    """Reported causes against the weather observed at either end, five rows per carrier.

    Flights without weather at both ends do not count towards the shares of
    adverse weather. A flight that two causes delayed counts under both.
    """
    ends = [nan_to_null(F.col(p + "weather_code")) for p in (ORIGIN_PREFIX, DEST_PREFIX)]
    worst = F.greatest(*ends)  # null only if both are
    ds = ds.withColumns({"_known": worst.isNotNull(), "_adverse": F.coalesce(worst >= ADVERSE_CODE, F.lit(False))})

    def adverse(flights: Column) -> Column:
        return F.try_divide(100.0 * F.count_if(flights & F.col("_adverse")), F.count_if(flights & F.col("_known")).cast("double"))

    sums, rows = [adverse(F.lit(True)).alias("all_adverse_pct")], []
    for i, (cause, code, column) in enumerate(CAUSES):
        minutes = nan_to_null(F.col(column))
        cancelled = F.coalesce((F.col("target_cancelled") == 1) & (F.col("CancellationCode") == code), F.lit(False)) if code else F.lit(False)
        delayed = F.coalesce(minutes > 0, F.lit(False))
        told = {
            "cancelled": F.count_if(cancelled),
            "delayed": F.count_if(delayed),
            "minutes": F.coalesce(F.sum(F.when(delayed, minutes)), F.lit(0.0)),
            "adverse_pct": adverse(cancelled | delayed),
        }
        sums += [value.alias(f"_{name}_{i}") for name, value in told.items()]
        rows.append(F.struct(F.lit(cause).alias("cause"), *[F.col(f"_{name}_{i}").alias(name) for name in told]))
    return ds.groupBy("Reporting_Airline").agg(*sums).select("Reporting_Airline", F.inline(F.array(*rows)), "all_adverse_pct")


def departure_delay_metrics(labelled: DataFrame) -> DataFrame:
    """How well departure delay predicts arrival delay on operated flights."""
    return regression_metrics(_delay_pairs(labelled), n_features=1)


def segment_errors(scored: DataFrame) -> DataFrame:
    """MAE for late (actual > 0) and not-late rows; empty when no row is late."""
    seg = F.when(F.col("actual") > 0, "late").otherwise("not_late")
    per = scored.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
    )
    # ``per`` has at most two rows, so an unpartitioned window over it is free.
    any_late = F.max((F.col("segment") == "late").cast("int")).over(Window.partitionBy())
    return per.withColumn("_late", any_late).filter(F.col("_late") == 1).drop("_late")


def departure_delay_segments(labelled: DataFrame) -> DataFrame:
    """Segment errors of departure delay as a predictor of arrival delay."""
    return segment_errors(_delay_pairs(labelled))
