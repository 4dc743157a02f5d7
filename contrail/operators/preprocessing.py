"""Preprocessing fitted on training rows only: medians, scaling, ordinal and target encoding.

Fitting is one aggregation per step; the fitted state is a handful of
numbers per feature (or one row per category value), small enough to keep in
a bundle and to broadcast. Applying it is a projection (plus broadcast joins
for categorical codes), so scoring never shuffles the scored rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.weather import nan_to_null
from contrail.operators.medians import medians
from contrail.session import broadcast_if_small, cut_lineage

MAX_CATEGORY_ROWS = 200_000
SMOOTHING_MIN_SAMPLES = 20
SMOOTHING = 10.0


def _num(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def fit_medians(train: DataFrame, cols: list[str]) -> dict[str, float]:
    """Exact median of each column's non-null, non-NaN training values; 0 for an empty column."""
    return medians(train, cols)


def approx_medians(train: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per feature: exact count of values and a median within rank error 1/accuracy (GK sketch)."""
    agg = train.agg(
        *[F.count(_num(c)).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(_num(c), 0.5, accuracy).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    rows = ", ".join(f"'{c}', n_{i}, m_{i}" for i, c in enumerate(cols))
    return agg.select(F.expr(f"stack({len(cols)}, {rows}) as (feature, n, approx_median)")).withColumn(
        "approx_median", F.col("approx_median").cast("double")
    )


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Numeric features as doubles with nulls (and NaN) replaced by the fitted medians."""
    return df.withColumns({c: F.coalesce(_num(c), F.lit(m)) for c, m in medians.items()})


def fit_scaler(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column over training rows; a std of 0 becomes 1."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        mean = row[f"m_{i}"] if row[f"m_{i}"] is not None else 0.0
        std = row[f"s_{i}"]
        out[c] = (float(mean), 1.0 if std is None or std == 0 or math.isnan(std) else float(std))
    return out


def scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Standardise columns with fitted (mean, std)."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def fit_ordinal(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code): distinct non-null training values, coded 0.. in code-point order."""
    parts = [
        train.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")).filter(F.col("value").isNotNull())
        for c in cols
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.distinct()
    # Binary collation sorts strings by UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def ordinal_encode(df: DataFrame, mapping: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each categorical column by its code; null or unseen values get -1."""
    m = broadcast_if_small(cut_lineage(mapping), MAX_CATEGORY_ROWS)
    out = df
    for c in cols:
        side = m.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(side, out[c].cast("string") == side[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


def smoothing_weight(n: Column) -> Column:
    """Weight of a category's own mean: 1 / (1 + exp(-(n - 20) / 10))."""
    return 1.0 / (1.0 + F.exp(-(n - SMOOTHING_MIN_SAMPLES) / SMOOTHING))


def fit_target_encoders(train: DataFrame, cols: list[str], targets: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per (column, value): the smoothed target mean of every encoder, and the encoders' priors.

    ``targets`` maps an encoder name to (population filter, target
    expression). The priors are one aggregate over the training rows; the
    per-value statistics are one aggregation over the unpivoted categoricals.
    """
    priors = train.agg(*[F.avg(F.when(pop, t)).alias(n) for n, (pop, t) in targets.items()]).first()
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    rows = train.select(
        pairs.alias("_cv"),
        *[F.when(pop, t).alias(f"_t_{n}") for n, (pop, t) in targets.items()],
        *[pop.alias(f"_p_{n}") for n, (pop, _) in targets.items()],
    )
    per_value = rows.groupBy(F.col("_cv.column").alias("column"), F.col("_cv.value").alias("value")).agg(
        *[x for n in targets for x in (F.count_if(F.col(f"_p_{n}")).alias(f"_n_{n}"), F.avg(f"_t_{n}").alias(f"_m_{n}"))]
    )
    out = [F.col("column"), F.col("value")]
    for n in targets:
        prior = F.lit(priors[n]).cast("double")
        w = smoothing_weight(F.col(f"_n_{n}"))
        value = F.when(F.col(f"_m_{n}").isNull(), prior).otherwise(w * F.col(f"_m_{n}") + (1 - w) * prior)
        out += [value.alias(f"te_{n}"), prior.alias(f"prior_{n}")]
    return per_value.filter(F.col("value").isNotNull()).select(*out)


def target_encode(df: DataFrame, encoders: DataFrame, cols: list[str], names: list[str], priors: dict[str, float]) -> DataFrame:
    """Add ``<column>_te_<encoder>``; unseen or null values get the encoder's prior."""
    enc = broadcast_if_small(cut_lineage(encoders), MAX_CATEGORY_ROWS)
    out = df
    for c in cols:
        side = enc.filter(F.col("column") == c).select(
            F.col("value").alias("_v"), *[F.col(f"te_{n}").alias(f"_te_{n}") for n in names]
        )
        out = out.join(side, out[c].cast("string") == side["_v"], "left")
        out = out.withColumns(
            {f"{c}_te_{n}": F.coalesce(F.col(f"_te_{n}"), F.lit(priors[n]).cast(T.DoubleType())) for n in names}
        ).drop("_v", *[f"_te_{n}" for n in names])
    return out


def assemble(df: DataFrame, order: list[str]) -> Column:
    """The model input as ``array<double>`` in the saved feature order."""
    return F.array(*[F.col(c).cast("double") for c in order])
