"""Training, scoring and explanation jobs for the three disruption models.

The training set is materialised once; preprocessing is fitted on its train
rows; each task's model is fitted on its own population of train rows and
evaluated on test rows. Models are saved in a bundle with the preprocessing
state, so that a reloaded bundle scores identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import models, preprocessing as prep, treeshap
from contrail.operators.boosting import Ensemble, Target, TreeParams, fit_together
from contrail.operators.bundle import ORDINAL, Bundle, load_bundle, save_bundle
from contrail.plans.modeling import Preprocessor, TASKS, target_encoders, train_rows, training_set
from contrail.schemas import CATEGORICAL_FEATURES, FEATURE_ORDER, LABELS, NUMERIC_FEATURES
from contrail.session import cut_lineage, fresh_dir, stored

# Default boosting parameters per kind of task, chosen by cross-validation on training rows.
# Delay minutes are heavy-tailed, so a strong penalty keeps leaves from chasing outliers.
CLASSIFIER_PARAMS = TreeParams()
REGRESSOR_PARAMS = TreeParams(l1=0.0, l2=100.0, min_weight=500.0)


def default_params(task: str) -> TreeParams:
    """Boosting parameters of a task."""
    return REGRESSOR_PARAMS if task in ("minutes", "log_minutes") else CLASSIFIER_PARAMS


PROBABILITY_PLACES = 4


def prepared_vectors(spark: SparkSession, root: str, ts: DataFrame | None = None) -> tuple[DataFrame, Preprocessor]:
    """(flight_id, split, labels, features) for every flight, and the fitted preprocessing.

    ``ts`` is the training set, for callers that have it already.
    """
    ts = training_set(spark, root) if ts is None else ts
    pre = Preprocessor.fit(train_rows(ts))
    vec = stored(pre.transform(ts).select("flight_id", "split", *LABELS, "features"), "vectors")
    return vec, pre


def positive_weight(train: DataFrame, label: str) -> float:
    """negatives / max(positives, 1) over the given rows."""
    row = train.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return row["neg"] / max(row["pos"], 1)


def target_of(vec: DataFrame, task: str, params: TreeParams | None = None) -> Target:
    """What a task's model learns from its population among the train rows; positives are weighted."""
    t, params = TASKS[task], params or default_params(task)
    train = t.population(train_rows(vec))
    if task == "minutes":
        return Target(train, F.col("target_delay_minutes"), False, params)
    if task == "log_minutes":
        return Target(train, F.log1p(F.greatest(F.col("target_delay_minutes"), F.lit(0.0))), False, params)
    return Target(train, F.col(t.label), True, params, positive_weight(train, t.label))


def fit_tasks(vec: DataFrame, tasks: list[str]) -> dict[str, Ensemble]:
    """Fit the tasks' models with their default parameters, all in the same jobs."""
    return dict(zip(tasks, fit_together([target_of(vec, task) for task in tasks])))


def fit_task(vec: DataFrame, task: str) -> Ensemble:
    """Fit one task's model on its train population."""
    return fit_tasks(vec, [task])[task]


def bundle_of(pre: Preprocessor, fitted: dict) -> Bundle:
    """A bundle holding the fitted preprocessing and models."""
    meta = {}
    for task in fitted:
        if task in ("cancelled", "delayed"):
            meta[task] = {"kind": "classifier", "target": TASKS[task].label}
        elif task == "log_minutes":
            meta[task] = {"kind": "regressor", "target": "log1p(max(target_delay_minutes, 0))", "inverse": "expm1"}
        else:
            meta[task] = {"kind": "regressor", "target": "target_delay_minutes"}
    return Bundle(pre.medians, pre.scaler, pre.mapping, FEATURE_ORDER, models=fitted, model_meta=meta)


def preprocess_with(bundle: Bundle, features: DataFrame) -> DataFrame:
    """Apply a bundle's saved preprocessing to rows of the training feature table."""
    if bundle.encoding != ORDINAL:
        return target_encoded(features, bundle)
    pre = Preprocessor(bundle.medians, bundle.scaler, bundle.codes, bundle.feature_order)
    return pre.transform(features)


def target_encoded(features: DataFrame, bundle: Bundle) -> DataFrame:
    """``features`` of a bundle whose categories stand for means of a target."""
    name, codes = bundle.encoding, bundle.codes
    prior = codes.agg(F.first(f"prior_{name}")).first()[0]
    scaled = prep.scale(prep.impute(features, bundle.medians), bundle.scaler)
    out = prep.target_encode(scaled, codes, CATEGORICAL_FEATURES, [name], {name: prior})
    return out.withColumn("features", prep.assemble(out, bundle.feature_order))


def score_with(bundle: Bundle, vec: DataFrame) -> DataFrame:
    """Both classifiers' class-1 probabilities (rounded), every row scored by both models."""
    out = models.positive_probability(bundle.models["cancelled"], vec, "_pc")
    out = models.positive_probability(bundle.models["delayed"], out, "_pd")
    return out.withColumn("cancel_probability", F.bround("_pc", PROBABILITY_PLACES)).withColumn(
        "delay_probability", F.bround("_pd", PROBABILITY_PLACES)
    ).drop("_pc", "_pd")


def _train_and_test(spark: SparkSession, root: str, task: str) -> tuple[DataFrame, object, Preprocessor]:
    vec, pre = prepared_vectors(spark, root)
    model = fit_task(vec, task)
    save_bundle(spark, bundle_of(pre, {task: model}), fresh_dir(spark, f"bundle_{task}"))
    test = TASKS["delayed" if task == "log_minutes" else task].population(vec.filter(F.col("split") == "test"))
    return test, model, pre


def train_cancellation_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the class-weighted cancellation classifier and score the test flights."""
    test, model, _ = _train_and_test(spark, root, "cancelled")
    scored = models.positive_probability(model, test, "_p")
    return scored.select(
        "flight_id", F.col("target_cancelled").alias("label"), F.bround("_p", PROBABILITY_PLACES).alias("cancel_probability")
    )


def train_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the class-weighted 15-minute delay classifier on operated flights and score operated test flights."""
    test, model, _ = _train_and_test(spark, root, "delayed")
    scored = models.positive_probability(model, test, "_p")
    return scored.select(
        "flight_id", F.col("target_delayed").alias("label"), F.bround("_p", PROBABILITY_PLACES).alias("delay_probability")
    )


def train_minutes_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the signed delay-minutes regression on operated flights and predict operated test flights."""
    test, model, _ = _train_and_test(spark, root, "minutes")
    scored = models.regression_prediction(model, test, "predicted_minutes")
    return scored.select("flight_id", F.col("target_delay_minutes").alias("label"), "predicted_minutes")


def train_log_minutes_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit log(1 + clipped minutes) and predict minutes back through exp(x) - 1."""
    test, model, _ = _train_and_test(spark, root, "log_minutes")
    scored = models.regression_prediction(model, test, "_log_pred")
    return scored.select(
        "flight_id",
        F.greatest(F.col("target_delay_minutes"), F.lit(0.0)).alias("label"),
        F.expm1("_log_pred").alias("predicted_minutes"),
    )


def trained_bundle(
    spark: SparkSession, root: str, path: str | None = None, ts: DataFrame | None = None
) -> tuple[str, DataFrame, Bundle]:
    """Train both classifiers and save them with the preprocessing: (bundle path, vectors, the fitted bundle)."""
    vec, pre = prepared_vectors(spark, root, ts)
    fitted = bundle_of(pre, fit_tasks(vec, ["cancelled", "delayed"]))
    target = path or fresh_dir(spark, "bundle")
    save_bundle(spark, fitted, target)
    return target, vec, fitted


def score_flights_batch(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """Every flight scored by a saved bundle (cancelled flights included); without one it is trained first."""
    ts = training_set(spark, root)
    bundle = load_bundle(spark, bundle_path or trained_bundle(spark, root, ts=ts)[0])
    vec = preprocess_with(bundle, ts)
    return score_with(bundle, vec).select("flight_id", "cancel_probability", "delay_probability")


def compare_bundles(fitted: Bundle, vec: DataFrame, reloaded: Bundle, features: DataFrame) -> DataFrame:
    """Per flight the scores of the fitted models, those of the reloaded bundle, and whether they are the same."""
    own = score_with(fitted, vec).select("flight_id", "cancel_probability", "delay_probability")
    again = score_with(reloaded, preprocess_with(reloaded, features)).select(
        "flight_id", F.col("cancel_probability").alias("reloaded_cancel"), F.col("delay_probability").alias("reloaded_delay")
    )
    same = F.col("cancel_probability").eqNullSafe(F.col("reloaded_cancel")) & F.col("delay_probability").eqNullSafe(F.col("reloaded_delay"))
    return own.join(again, "flight_id").withColumn("identical", same)


def save_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Save a bundle, reload it, and compare scores of the fitted and reloaded models per flight."""
    ts = training_set(spark, root)
    path, vec, fitted = trained_bundle(spark, root, ts=ts)
    compared = compare_bundles(fitted, vec, load_bundle(spark, path), ts)
    return compared.withColumn("bundle_path", F.lit(path))


CONTRIBUTIONS = "flight_id bigint, base_value double, margin double, contributions array<struct<feature:string,value:double>>"


def contributions(model: Ensemble, rows: DataFrame, order: list[str], id_col: str = "flight_id") -> DataFrame:
    """``id, base_value, margin, contributions`` of each row's ``features``, on the scale of the model's raw output."""
    explained = treeshap.explain_batches(treeshap.explainer(model, len(order)), order)
    return rows.select(id_col, "features").mapInArrow(explained, CONTRIBUTIONS.replace("flight_id", id_col))


def explain_predictions(spark: SparkSession, root: str, bundle_path: str | None = None) -> DataFrame:
    """Exact tree contributions of each flight's delay score by a saved bundle, on the log-odds scale."""
    ts = training_set(spark, root)
    bundle = load_bundle(spark, bundle_path or trained_bundle(spark, root, ts=ts)[0])
    return contributions(bundle.models["delayed"], preprocess_with(bundle, ts), bundle.feature_order)


def explain_cancellation_and_minutes(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Tree contributions of the cancellation and minutes models on their test flights.

    The twenty features with the largest mean absolute contribution per task
    are written to ``report``.
    """
    vec, pre = prepared_vectors(spark, root)
    path = fresh_dir(spark, "bundle_explained")
    fitted = fit_tasks(vec, ["cancelled", "minutes"])
    save_bundle(spark, bundle_of(pre, fitted), path)
    parts = []
    for task, model in fitted.items():
        told = contributions(model, TASKS[task].population(vec.filter(F.col("split") == "test")), FEATURE_ORDER)
        parts.append(told.select(F.lit(task).alias("task"), "flight_id", "base_value", F.col("margin").alias("prediction"), "contributions"))
    explained = stored(parts[0].unionByName(parts[1]), "contributions")
    weight = explained.select("task", F.explode("contributions").alias("c")).groupBy("task", F.col("c.feature").alias("feature"))
    ranked = weight.agg(F.avg(F.abs(F.col("c.value"))).alias("mean_abs_value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("task").orderBy(F.col("mean_abs_value").desc(), "feature"))
    )
    ranked.filter(F.col("rank") <= 20).coalesce(1).write.parquet(report or fresh_dir(spark, "top_contributions"))
    return explained


def train_target_encoded_models(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All three models on target-encoded categories: (task, flight_id, label, score) of their test flights.

    Each task has an encoder of its own target. Every model is saved in the
    folder of its task under ``store``, with its encoder, medians, scaling and
    feature order.
    """
    store = store or fresh_dir(spark, "bundles_encoded")
    ts = training_set(spark, root)
    train = train_rows(ts)
    pre, targets = Preprocessor.fit(train), target_encoders()
    encoders = cut_lineage(prep.fit_target_encoders(train, CATEGORICAL_FEATURES, targets))
    priors = encoders.agg(*[F.first(f"prior_{n}").alias(n) for n in targets]).first().asDict()
    scaled = prep.scale(prep.impute(ts, pre.medians), pre.scaler)
    encoded = stored(prep.target_encode(scaled, encoders, CATEGORICAL_FEATURES, list(targets), priors), "encoded")
    names = {"cancelled": "cancel", "delayed": "delay", "log_minutes": "logmin"}
    orders = {task: [*NUMERIC_FEATURES, *[f"{c}_te_{e}" for c in CATEGORICAL_FEATURES]] for task, e in names.items()}
    vectors = {task: encoded.select("flight_id", "split", *LABELS, prep.assemble(encoded, order).alias("features")) for task, order in orders.items()}
    models_of = dict(zip(names, fit_together([target_of(vec, task) for task, vec in vectors.items()])))
    parts = []
    for task, encoder in names.items():
        order, vec, model = orders[task], vectors[task], models_of[task]
        meta = bundle_of(pre, {task: model}).model_meta
        saved = Bundle(pre.medians, pre.scaler, encoders, order, models={task: model}, model_meta=meta, encoding=encoder)
        save_bundle(spark, saved, f"{store}/{task}")
        t = TASKS["delayed" if task == "log_minutes" else task]
        test = t.population(vec.filter(F.col("split") == "test"))
        if task == "log_minutes":
            scored = models.regression_prediction(model, test, "_p")
            label, score = F.greatest(F.col("target_delay_minutes"), F.lit(0.0)), F.expm1("_p")
        else:
            scored = models.positive_probability(model, test, "_p")
            label, score = F.col(t.label).cast("double"), F.bround("_p", PROBABILITY_PLACES)
        name = "minutes" if task == "log_minutes" else task
        parts.append(scored.select(F.lit(name).alias("task"), "flight_id", label.alias("label"), score.alias("score")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def model_feature_importance(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The delay model's built-in split importances, top ``k`` features ranked.

    This is the fallback ranking when no per-flight attributions are at hand.
    The importance vector has one entry per feature, so it is small.
    """
    vec, _ = prepared_vectors(spark, root)
    model = fit_task(vec, "delayed")
    values = model.importances(len(FEATURE_ORDER)).tolist()
    rows = sorted(zip(FEATURE_ORDER, values), key=lambda fv: (-fv[1], fv[0]))[:k]
    return spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int"
    )
