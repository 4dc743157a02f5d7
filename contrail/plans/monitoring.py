"""Jobs over the log of deployed-model scores: accuracy, calibration, attributions, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import factors, metrics, narratives
from contrail.operators.calibration import calibrate
from contrail.operators.labels import label_columns
from contrail.operators.weather import current_observations
from contrail.plans.dataset import MATCH_COLUMNS, dealt_by_day, labelled_from_observations
from contrail.session import cut_lineage, fresh_dir
from contrail.sources.tables import read_flights, read_table, read_weather

FOLDS = 10
#: The weather that narratives, prompts and prediction records tell of.
REPORTED_MEASURES = ("temperature_2m", "wind_speed_10m", "wind_gusts_10m", "visibility", "precipitation")


def logged_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score log with exact repeats counted once (rows equal in score_id are copies)."""
    return read_table(spark, root, "score_log").dropDuplicates(["score_id"])


def scores_with_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each logged score with its flight's Month and labels; a flight scored twice counts twice.

    The flights side is deduplicated over just the five columns it needs, so
    the deduplicating shuffle stays narrow.
    """
    flights = read_flights(spark, root, "Month", "Cancelled", "ArrDel15", "ArrDelay").withColumns(label_columns()).select(
        "flight_id", "Month", "target_cancelled", "target_delayed"
    )
    return logged_scores(spark, root).join(flights, "flight_id")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of logged cancellation scores against actual cancellations."""
    scored = scores_with_outcomes(spark, root)
    return metrics.roc_auc(scored, "target_cancelled", "cancel_probability")


def recalibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """What each logged score is worth as a probability, learnt from how the scored flights turned out.

    Delay scores count only for flights that operated.
    """
    scored = scores_with_outcomes(spark, root)
    tasks = F.array(
        F.struct(F.lit("cancelled").alias("task"), F.col("cancel_probability").alias("score"), F.col("target_cancelled").alias("label")),
        F.struct(F.lit("delayed").alias("task"), F.col("delay_probability").alias("score"), F.when(F.col("target_cancelled") == 0, F.col("target_delayed")).alias("label")),
    )
    rows = scored.select("model_version", F.inline(tasks))
    return calibrate(rows, ["model_version", "task"], "label", "score")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages of logged delay scores."""
    scored = scores_with_outcomes(spark, root).filter(F.col("delay_probability").isNotNull())
    scored = scored.withColumn("_pred", (F.col("delay_probability") > 0.5).cast("int"))
    return metrics.classification_report(scored, "target_delayed", "_pred")


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """AUC and accuracy per fold (flight_id mod 10), summarised over folds."""
    scored = scores_with_outcomes(spark, root).withColumn("fold", F.pmod("flight_id", F.lit(FOLDS)).cast("int"))
    auc = metrics.roc_auc(scored, "target_cancelled", "cancel_probability", ["fold"]).select(
        "fold", F.lit("auc").alias("metric"), F.col("auc").alias("value")
    )
    acc = (
        scored.filter(F.col("delay_probability").isNotNull())
        .groupBy("fold")
        .agg(F.avg(((F.col("delay_probability") > 0.5) == (F.col("target_delayed") == 1)).cast("double")).alias("value"))
        .select("fold", F.lit("accuracy").alias("metric"), "value")
    )
    return metrics.metric_summary(auc.unionByName(acc))


def logged_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and flight month: ROC areas, mean score and observed cancellation rate."""
    scored = scores_with_outcomes(spark, root)
    keys = ["model_version", "Month"]
    base = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("cancel_probability").alias("mean_cancel_probability"),
        F.avg(F.col("target_cancelled").cast("double")).alias("cancel_rate"),
    )
    cancel = metrics.roc_auc(scored, "target_cancelled", "cancel_probability", keys).select(
        *keys, F.col("auc").alias("cancel_auc")
    )
    delay = metrics.roc_auc(
        scored.filter(F.col("target_cancelled") == 0), "target_delayed", "delay_probability", keys
    ).select(*keys, F.col("auc").alias("delay_auc"))
    out = base.join(cancel, keys, "left").join(delay, keys, "left")
    return out.select(*keys, "n", "cancel_auc", "delay_auc", "mean_cancel_probability", "cancel_rate")


def score_calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Observed delay rate against mean logged delay probability in ten bins."""
    scored = scores_with_outcomes(spark, root).filter(
        F.col("delay_probability").isNotNull() & (F.col("target_cancelled") == 0)
    )
    return metrics.calibration_bins(scored, "target_delayed", "delay_probability")


def top_factors(spark: SparkSession, root: str) -> DataFrame:
    """The eight largest signed contributions of each logged score."""
    return factors.top_factor_rows(logged_scores(spark, root))


def label_factors(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> DataFrame:
    """Top factors with readable display names (an optional name map wins)."""
    rows = top_factors(spark, root)
    return rows.select("score_id", "rank", "feature", factors.display_name(F.col("feature"), names).alias("display_name"))


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty features with the largest mean absolute contribution."""
    return factors.global_importance(logged_scores(spark, root))


def risk_badges(spark: SparkSession, root: str) -> DataFrame:
    """Traffic-light badge of each logged score."""
    scores = logged_scores(spark, root)
    badge, color = narratives.risk_badge(F.col("cancel_probability"), F.col("delay_probability"))
    return scores.select("score_id", badge.alias("badge"), color.alias("color"))


def scored_flights_with_weather(spark: SparkSession, root: str, scores: DataFrame, facts: tuple[str, ...]) -> DataFrame:
    """The labelled dataset of flights that appear in ``scores``, with the weather that narratives tell of and the flight columns ``facts``.

    The semi join and the match with the weather move whole rows, so columns are left out before them.
    Repeated landings are dropped after it, among the flights that are left.
    """
    flights = read_table(spark, root, "flights").select("flight_id", *dict.fromkeys([*MATCH_COLUMNS, *facts]))
    flights = dealt_by_day(flights.join(scores.select("flight_id").distinct(), "flight_id", "left_semi")).distinct()
    observations = current_observations(read_weather(spark, root, *REPORTED_MEASURES))
    return labelled_from_observations(flights, observations, measures=REPORTED_MEASURES)


def _narrated(spark: SparkSession, root: str, *facts: str) -> DataFrame:
    # Copies of a score share its flight, so one shuffle serves to drop them and to meet the flights.
    scores = read_table(spark, root, "score_log").repartition("flight_id").dropDuplicates(["flight_id", "score_id"])
    ds = scored_flights_with_weather(spark, root, scores, facts)
    df = scores.join(ds, "flight_id", "left")
    c, d = F.col("cancel_probability") * 100, F.col("delay_probability") * 100
    cl, dl = narratives.level(c, narratives.CANCEL_LEVELS), narratives.level(d, narratives.DELAY_LEVELS)
    notes = narratives.weather_notes(
        (F.col("origin_wx_wind_gusts_10m"), F.col("dest_wx_wind_gusts_10m")),
        (F.col("origin_wx_visibility"), F.col("dest_wx_visibility")),
        (F.col("origin_wx_precipitation"), F.col("dest_wx_precipitation")),
    )
    known = F.col("cancel_probability").isNotNull() & F.col("delay_probability").isNotNull()
    return df.withColumns(
        {
            "_known": known,
            "cancel_level": cl,
            "delay_level": dl,
            "weather_notes": notes,
            "narrative": narratives.narrative(cl, c, dl, d, notes),
        }
    )


def risk_narratives(spark: SparkSession, root: str) -> DataFrame:
    """Templated risk narrative per logged score, with weather notes from both ends."""
    return _narrated(spark, root).filter("_known").select(
        "score_id", "cancel_level", "delay_level", "weather_notes", "narrative"
    )


def prediction_record_frame(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> DataFrame:
    """Nested prediction records per logged score."""
    df = _narrated(spark, root, "CRSElapsedTime", "Distance")

    def end(prefix: str):
        return F.struct(
            F.col(prefix + "temperature_2m").alias("temp"),
            F.col(prefix + "wind_speed_10m").alias("wind"),
            F.col(prefix + "visibility").alias("visibility"),
        )

    return df.select(
        "score_id",
        "cancel_probability",
        "delay_probability",
        factors.labelled_factor_array(F.col("contributions"), names).alias("shap_factors"),
        F.col("Dest").alias("destination"),
        F.col("Distance").alias("distance"),
        F.col("CRSElapsedTime").cast("int").alias("elapsed_time"),
        F.when(F.col("_known"), F.col("narrative")).alias("llm_analysis"),
        end("origin_wx_").alias("origin_weather"),
        end("dest_wx_").alias("dest_weather"),
    )


def prediction_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nested records; each is also written as one line of JSON (nulls kept) under ``out_dir``."""
    records = cut_lineage(prediction_record_frame(spark, root))
    target = out_dir or fresh_dir(spark, "prediction_records")
    as_json = F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"})
    records.select(as_json.alias("value")).write.mode("overwrite").text(target)
    return records


def summary_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Per logged score, the prompt text for an external summary of the flight's risk."""
    df = _narrated(spark, root, "Reporting_Airline", "Flight_Number_Reporting_Airline")

    def end_text(label: str, prefix: str):
        return F.format_string(
            f"{label}: temp %sF, wind %s mph, gusts %s mph, visibility %s ft, precip %s in",
            *[F.coalesce(F.col(prefix + m).cast("string"), F.lit("n/a"))
              for m in ("temperature_2m", "wind_speed_10m", "wind_gusts_10m", "visibility", "precipitation")],
        )

    top5 = F.slice(factors.ranked_factors(F.col("contributions"), 5), 1, 5)
    factor_text = F.array_join(
        F.transform(top5, lambda c: F.concat(c["feature"], F.lit(" "), F.format_string("%+.4f", c["value"]))),
        "; ",
    )
    prompt = F.concat_ws(
        "\n",
        F.format_string("Flight %s %s from %s to %s on %s at %s.",
                        F.col("Reporting_Airline"), F.col("Flight_Number_Reporting_Airline").cast("string"),
                        F.col("Origin"), F.col("Dest"), F.col("FlightDate"), F.col("CRSDepTime")),
        F.format_string("Cancellation probability %.1f%%, delay probability %.1f%%.",
                        F.bround(F.col("cancel_probability") * 100, 1), F.bround(F.col("delay_probability") * 100, 1)),
        end_text("Origin weather", "origin_wx_"),
        end_text("Destination weather", "dest_wx_"),
        F.concat(F.lit("Top factors: "), factor_text),
    )
    return df.filter("_known").select("score_id", "flight_id", prompt.alias("prompt"))
