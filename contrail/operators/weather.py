"""Weather store operators: one current observation per airport and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.weather import nan_to_null
from contrail.schemas import MEASURES


def current_observations(pulls: DataFrame, keys: tuple[str, ...] = ("airport", "time")) -> DataFrame:
    """Reduce weather pulls to one row per ``keys``: the row with the latest ``fetched_at`` wins.

    Rows sharing the keys and ``fetched_at`` are identical copies, so the
    result does not depend on row order. ``max_by`` aggregates partially on
    the map side, so a busy airport-hour pulled many times is collapsed
    before the shuffle. NaN measures become null.
    """
    present = [m for m in MEASURES if m in pulls.columns]
    payload = F.struct(*[F.col(m) for m in present], F.col("fetched_at"))
    reduced = pulls.groupBy(*keys).agg(F.max_by(payload, F.col("fetched_at")).alias("_obs"))
    return reduced.select(
        *keys,
        *[nan_to_null(F.col(f"_obs.{m}")).alias(m) for m in present],
        F.col("_obs.fetched_at").alias("fetched_at"),
    )


def conform_measures(obs: DataFrame, prefix: str, keys: tuple[str, ...] = ("airport", "time")) -> DataFrame:
    """Give observations the dataset layout: all 17 measures, typed double, prefixed.

    A column named ``visibilityl`` is read as ``visibility``; an absent
    measure becomes an all-null column; NaN becomes null.
    """
    cols = set(obs.columns)
    if "visibility" not in cols and "visibilityl" in cols:
        obs = obs.withColumnRenamed("visibilityl", "visibility")
        cols = set(obs.columns)
    out = [F.col(k) for k in keys]
    for m in MEASURES:
        value = nan_to_null(F.col(m).cast("double")) if m in cols else F.lit(None).cast("double")
        out.append(value.alias(prefix + m))
    return obs.select(*out)
