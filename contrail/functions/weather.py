"""Weather risk features, under the training and the serving definitions.

The two profiles differ on purpose: the models were trained with the
``training`` thresholds, while request scoring historically used the
``serving`` ones. A bundle records its profile so scoring matches training.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING = "training"
SERVING = "serving"

# Thresholds per profile: low cloud cover (%), visibility (feet).
LOW_CEILING = {TRAINING: ("gt", 85.0), SERVING: ("ge", 80.0)}
LOW_VISIBILITY_FEET = {TRAINING: 15840.0, SERVING: 5280.0}
ADVERSE_CODE = 50.0  # WMO weather codes from drizzle upwards
THUNDERSTORM_CODE = 95.0


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values pass through."""
    return F.when(~F.isnan(col), col)


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, 0 where it fails or is unknown."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def weather_feature_columns(prefix: str = "", profile: str = TRAINING) -> dict[str, Column]:
    """The six derived features for the measures named ``prefix + measure``."""

    def m(name: str) -> Column:
        return nan_to_null(F.col(prefix + name))

    code = m("weather_code")
    low = m("cloud_cover_low")
    op, bound = LOW_CEILING[profile]
    ceiling = low > bound if op == "gt" else low >= bound
    if profile == TRAINING:
        precip = m("rain") + m("snowfall")
    else:
        precip = F.coalesce(m("rain"), F.lit(0.0)) + F.coalesce(m("snowfall"), F.lit(0.0))
    return {
        prefix + "temp_dew_spread": m("temperature_2m") - m("dew_point_2m"),
        prefix + "adverse_wx": flag(code >= ADVERSE_CODE),
        prefix + "tstorm": flag(code >= THUNDERSTORM_CODE),
        prefix + "total_precip": precip,
        prefix + "low_ceiling": flag(ceiling),
        prefix + "low_vis": flag(m("visibility") < LOW_VISIBILITY_FEET[profile]),
    }
