"""Jobs that prepare model inputs: splits, folds, samples, fitted preprocessing, vectors.

Statistics are always fitted on training rows only and then applied to every
row. The training set (features, labels, split) is materialised once in the
checkpoint folder, because each fit reads it again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import preprocessing as prep
from contrail.operators import sampling
from contrail.operators.labels import label_columns
from contrail.plans.build import training_feature_table
from contrail.schemas import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES
from contrail.session import cut_lineage, stored
from contrail.sources.tables import read_flights

TUNING_SAMPLE_ROWS = 500_000
CV_FOLDS = 10


@dataclass(frozen=True)
class Task:
    """A model task: its population, label and fold strata."""

    name: str
    label: str
    operated_only: bool
    classifier: bool

    def population(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("target_cancelled") == 0) if self.operated_only else df

    def stratum(self) -> Column:
        if self.classifier:
            return F.col(self.label)
        return (F.col(self.label) > 0).cast("int")


TASKS = {
    "cancelled": Task("cancelled", "target_cancelled", False, True),
    "delayed": Task("delayed", "target_delayed", True, True),
    "minutes": Task("minutes", "target_delay_minutes", True, False),
    "log_minutes": Task("log_minutes", "target_delay_minutes", True, False),
}


def split_flights(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights with labels and the shared 80/20 split stratified on cancellation."""
    flights = read_flights(spark, root, "FlightDate", "Cancelled", "ArrDel15", "ArrDelay").withColumns(label_columns()).select(
        "flight_id", "FlightDate", "target_cancelled", "target_delayed", "target_delay_minutes"
    )
    return sampling.stratified_split(flights, "target_cancelled")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """The shared 80/20 train/test split per flight, stratified on cancellation."""
    return split_flights(spark, root).select("flight_id", "split")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Train (January-October), validation (November) and test (December) by flight date."""
    return sampling.temporal_split(read_flights(spark, root, "FlightDate")).select("flight_id", "split")


def assign_flight_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers 1..N by flight date (unparseable last), then flight id."""
    return sampling.sequence_numbers(read_flights(spark, root, "FlightDate")).select(
        "flight_id", "seq"
    )


def task_train_rows(spark: SparkSession, root: str, task: str) -> DataFrame:
    """A task's population among the training rows."""
    t = TASKS[task]
    return t.population(split_flights(spark, root)).filter(F.col("split") == "train")


def subsample_rows(spark: SparkSession, root: str, task: str = "cancelled", n: int = TUNING_SAMPLE_ROWS) -> DataFrame:
    """The tuning sample of one task: all train rows if few, else exactly ``n`` (stratified for classifiers)."""
    t = TASKS[task]
    rows = task_train_rows(spark, root, task)
    picked = sampling.subsample(rows, n, t.label if t.classifier else None)
    return picked.select("flight_id", F.col(t.label).cast("double").alias("label"))


def stratified_folds(spark: SparkSession, root: str, task: str = "cancelled", k: int = CV_FOLDS) -> DataFrame:
    """Ten cross-validation folds over a task's training rows, balanced within each stratum."""
    t = TASKS[task]
    rows = task_train_rows(spark, root, task)
    return sampling.stratified_folds(rows, t.stratum(), k).select("flight_id", "fold")


def split_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per task: train and test row counts and the mean training label."""
    df = split_flights(spark, root)
    op = F.col("target_cancelled") == 0
    train = F.col("split") == "train"
    agg = df.agg(
        F.count_if(train).alias("c_train"),
        F.count_if(~train).alias("c_test"),
        F.avg(F.when(train, F.col("target_cancelled").cast("double"))).alias("c_mean"),
        F.count_if(op & train).alias("o_train"),
        F.count_if(op & ~train).alias("o_test"),
        F.avg(F.when(op & train, F.col("target_delayed").cast("double"))).alias("d_mean"),
        F.avg(F.when(op & train, F.col("target_delay_minutes"))).alias("m_mean"),
    )
    rows = F.array(
        F.struct(F.lit("cancelled").alias("task"), F.col("c_train").alias("train_rows"), F.col("c_test").alias("test_rows"), F.col("c_mean").alias("train_mean")),
        F.struct(F.lit("delayed").alias("task"), F.col("o_train").alias("train_rows"), F.col("o_test").alias("test_rows"), F.col("d_mean").alias("train_mean")),
        F.struct(F.lit("minutes").alias("task"), F.col("o_train").alias("train_rows"), F.col("o_test").alias("test_rows"), F.col("m_mean").alias("train_mean")),
    )
    return agg.select(F.inline(rows))


def class_weight_rows(train: DataFrame) -> DataFrame:
    """Per classifier: negatives, positives and pos_weight = negatives / max(positives, 1)."""
    op = F.col("target_cancelled") == 0
    agg = train.agg(
        F.count_if(F.col("target_cancelled") == 0).alias("c_neg"),
        F.count_if(F.col("target_cancelled") == 1).alias("c_pos"),
        F.count_if(op & (F.col("target_delayed") == 0)).alias("d_neg"),
        F.count_if(op & (F.col("target_delayed") == 1)).alias("d_pos"),
    )

    def row(name, neg, pos):
        return F.struct(
            F.lit(name).alias("task"), F.col(neg).alias("negatives"), F.col(pos).alias("positives"),
            (F.col(neg) / F.greatest(F.col(pos), F.lit(1))).cast("double").alias("pos_weight"),
        )

    return agg.select(F.inline(F.array(row("cancelled", "c_neg", "c_pos"), row("delayed", "d_neg", "d_pos"))))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight of each classifier from its training rows."""
    return class_weight_rows(split_flights(spark, root).filter(F.col("split") == "train"))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The 61 features, labels and split per flight, materialised once."""
    features = stored(training_feature_table(spark, root), "training_set")
    return sampling.stratified_split(features, "target_cancelled")


def train_rows(df: DataFrame) -> DataFrame:
    """Rows of the training split."""
    return df.filter(F.col("split") == "train")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features with nulls filled by training medians."""
    ts = training_set(spark, root)
    medians = prep.fit_medians(train_rows(ts), NUMERIC_FEATURES)
    return prep.impute(ts, medians).select("flight_id", "split", *NUMERIC_FEATURES)


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric feature: exact count and an approximate training median (rank error 1e-4)."""
    return prep.approx_medians(train_rows(training_set(spark, root)), NUMERIC_FEATURES)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Imputed numeric features standardised with training mean and population std."""
    ts = training_set(spark, root)
    imputed = prep.impute(ts, prep.fit_medians(train_rows(ts), NUMERIC_FEATURES))
    stats = prep.fit_scaler(train_rows(imputed), NUMERIC_FEATURES)
    return prep.scale(imputed, stats).select("flight_id", "split", *NUMERIC_FEATURES)


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features as positions among the sorted training values (-1 when unseen)."""
    ts = training_set(spark, root)
    mapping = prep.fit_ordinal(train_rows(ts), CATEGORICAL_FEATURES)
    return prep.ordinal_encode(ts, mapping, CATEGORICAL_FEATURES).select("flight_id", "split", *CATEGORICAL_FEATURES)


def target_encoders() -> dict[str, tuple[Column, Column]]:
    """The three target encoders: (population filter, target) per name."""
    return {
        "cancel": (F.lit(True), F.col("target_cancelled").cast("double")),
        "delay": (F.col("target_cancelled") == 0, F.col("target_delayed").cast("double")),
        "logmin": (F.col("target_cancelled") == 0, F.log1p(F.greatest(F.col("target_delay_minutes"), F.lit(0.0)))),
    }


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Categorical features encoded by smoothed training means of each task target."""
    ts = training_set(spark, root)
    train = train_rows(ts)
    targets = target_encoders()
    encoders = cut_lineage(prep.fit_target_encoders(train, CATEGORICAL_FEATURES, targets))
    priors = {n: encoders.select(F.first(f"prior_{n}")).first()[0] for n in targets}
    out = prep.target_encode(ts, encoders, CATEGORICAL_FEATURES, list(targets), priors)
    cols = [f"{c}_te_{n}" for n in targets for c in CATEGORICAL_FEATURES]
    return out.select("flight_id", "split", *cols)


@dataclass
class Preprocessor:
    """Fitted preprocessing: medians, scaler statistics and ordinal codes."""

    medians: dict[str, float]
    scaler: dict[str, tuple[float, float]]
    mapping: DataFrame
    order: list[str] = field(default_factory=lambda: list(FEATURE_ORDER))

    @staticmethod
    def fit(train: DataFrame) -> "Preprocessor":
        medians = prep.fit_medians(train, NUMERIC_FEATURES)
        scaler = prep.fit_scaler(prep.impute(train, medians), NUMERIC_FEATURES)
        mapping = cut_lineage(prep.fit_ordinal(train, CATEGORICAL_FEATURES))
        return Preprocessor(medians, scaler, mapping)

    def transform(self, df: DataFrame) -> DataFrame:
        out = prep.scale(prep.impute(df, self.medians), self.scaler)
        out = prep.ordinal_encode(out, self.mapping, CATEGORICAL_FEATURES)
        return out.withColumn("features", prep.assemble(out, self.order))


def assembled_features(spark: SparkSession, root: str) -> DataFrame:
    """Training set rows with the 61-value model input in the saved order."""
    ts = training_set(spark, root)
    return Preprocessor.fit(train_rows(ts)).transform(ts)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's model input vector (array of 61 doubles) with its split."""
    return assembled_features(spark, root).select("flight_id", "split", "features")


# Reference SQL (DuckDB) for the jobs above whose result does not depend on the seeded split.
TEMPORAL_SPLIT_SQL = """
WITH fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1),
d AS (
  SELECT flight_id, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS day
  FROM fl
)
SELECT flight_id,
  CASE WHEN day IS NULL OR year(day) <> 2024 THEN NULL
       WHEN month(day) <= 10 THEN 'train' WHEN month(day) = 11 THEN 'validation' ELSE 'test' END AS split
FROM d"""

ASSIGN_FLIGHT_SEQUENCE_SQL = """
WITH fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1),
d AS (
  SELECT flight_id, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS day
  FROM fl
)
SELECT flight_id, row_number() OVER (ORDER BY day NULLS LAST, flight_id)::BIGINT AS seq FROM d"""
