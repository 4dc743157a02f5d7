"""Reference SQL (DuckDB) for the score-log jobs of ``contrail.plans.monitoring``."""

from contrail.plans.sql_common import LABELLED_DATASET_CTE

SCORED_CTE = """
fl AS (SELECT * FROM flights QUALIFY row_number() OVER (PARTITION BY flight_id) = 1),
sl AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
s AS (
  SELECT sl.*, fl.Month,
    CAST(coalesce(fl.Cancelled, 0) AS INTEGER) AS target_cancelled,
    CAST(coalesce(fl.ArrDel15, 0) AS INTEGER) AS target_delayed
  FROM sl JOIN fl USING (flight_id)
)"""


def pair_auc_sql(rows: str, label: str, score: str, keys: list[str]) -> str:
    """Brute-force ROC area per group: compare every positive with every negative."""
    k = ", ".join(keys)
    on = " AND ".join([f"p.{x} IS NOT DISTINCT FROM n.{x}" for x in keys]) or "TRUE"
    sel = (k + ", ") if keys else ""
    grp = f"GROUP BY {k}" if keys else ""
    pk = ", ".join(f"p.{x}" for x in keys)
    return f"""(
  SELECT {sel}count(*) FILTER (WHERE {label} = 1)::BIGINT AS positives,
         count(*) FILTER (WHERE {label} = 0)::BIGINT AS negatives
  FROM {rows} WHERE {score} IS NOT NULL {grp}
) c LEFT JOIN (
  SELECT {(pk + ", ") if keys else ""}sum(CASE WHEN p.{score} > n.{score} THEN 1.0 WHEN p.{score} = n.{score} THEN 0.5 ELSE 0.0 END) AS credit
  FROM {rows} p JOIN {rows} n ON {on}
  WHERE p.{label} = 1 AND n.{label} = 0 AND p.{score} IS NOT NULL AND n.{score} IS NOT NULL
  {("GROUP BY " + pk) if keys else ""}
) q ON {" AND ".join([f"c.{x} IS NOT DISTINCT FROM q.{x}" for x in keys]) or "TRUE"}"""


ROC_AUC_SQL = "WITH " + SCORED_CTE.strip() + f"""
SELECT positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN credit / (positives::DOUBLE * negatives) END AS auc
FROM {pair_auc_sql("s", "target_cancelled", "cancel_probability", [])}"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE.strip() + """,
c AS (
  SELECT count(*) FILTER (WHERE target_delayed = 1 AND delay_probability > 0.5) AS tp,
         count(*) FILTER (WHERE target_delayed = 0 AND delay_probability > 0.5) AS fp,
         count(*) FILTER (WHERE target_delayed = 1 AND delay_probability <= 0.5) AS fn,
         count(*) FILTER (WHERE target_delayed = 0 AND delay_probability <= 0.5) AS tn
  FROM s WHERE delay_probability IS NOT NULL
),
r AS (
  SELECT coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
         tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n,
         coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS acc
  FROM c
),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1,
         coalesce(s0 / nullif(n, 0), 0.0) AS w0, coalesce(s1 / nullif(n, 0), 0.0) AS w1
  FROM r
)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n::BIGINT FROM f"""

FOLD_SUMMARY_SQL = "WITH " + SCORED_CTE.strip() + f""",
sf AS (SELECT *, flight_id % 10 AS fold FROM s),
folds AS (
  SELECT c.fold, 'auc' AS metric,
    CASE WHEN positives > 0 AND negatives > 0 THEN credit / (positives::DOUBLE * negatives) END AS value
  FROM {pair_auc_sql("sf", "target_cancelled", "cancel_probability", ["fold"])}
  UNION ALL
  SELECT fold, 'accuracy', avg(CASE WHEN (delay_probability > 0.5) = (target_delayed = 1) THEN 1.0 ELSE 0.0 END)
  FROM sf WHERE delay_probability IS NOT NULL GROUP BY fold
)
SELECT metric, count(value)::INTEGER AS folds, avg(value) AS mean, stddev_pop(value) AS std,
  min(value) AS min, max(value) AS max
FROM folds WHERE value IS NOT NULL GROUP BY metric"""

LOGGED_SCORE_AUC_SQL = "WITH " + SCORED_CTE.strip() + f""",
op AS (SELECT * FROM s WHERE target_cancelled = 0),
ca AS (
  SELECT c.model_version, c.Month,
    CASE WHEN positives > 0 AND negatives > 0 THEN credit / (positives::DOUBLE * negatives) END AS cancel_auc
  FROM {pair_auc_sql("s", "target_cancelled", "cancel_probability", ["model_version", "Month"])}
),
da AS (
  SELECT c.model_version, c.Month,
    CASE WHEN positives > 0 AND negatives > 0 THEN credit / (positives::DOUBLE * negatives) END AS delay_auc
  FROM {pair_auc_sql("op", "target_delayed", "delay_probability", ["model_version", "Month"])}
),
b AS (
  SELECT model_version, Month, count(*)::BIGINT AS n, avg(cancel_probability) AS mean_cancel_probability,
    avg(target_cancelled::DOUBLE) AS cancel_rate
  FROM s GROUP BY model_version, Month
)
SELECT b.model_version, b.Month, n, cancel_auc, delay_auc, mean_cancel_probability, cancel_rate
FROM b LEFT JOIN ca USING (model_version, Month) LEFT JOIN da USING (model_version, Month)"""

SCORE_CALIBRATION_BINS_SQL = "WITH " + SCORED_CTE.strip() + """
SELECT CAST(least(floor(10 * delay_probability), 9) AS INTEGER) AS bin, count(*)::BIGINT AS n,
  avg(delay_probability) AS mean_probability, avg(target_delayed::DOUBLE) AS observed_rate
FROM s WHERE delay_probability IS NOT NULL AND target_cancelled = 0 GROUP BY 1"""

_FACTORS_CTE = """
sl AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
e AS (SELECT score_id, unnest(contributions) AS c FROM sl),
r AS (
  SELECT score_id, c.feature AS feature, c.value AS value,
    row_number() OVER (PARTITION BY score_id ORDER BY abs(c.value) DESC, c.feature) AS rank,
    max(abs(c.value)) OVER (PARTITION BY score_id) AS largest
  FROM e
)"""

TOP_FACTORS_SQL = "WITH " + _FACTORS_CTE.strip() + """
SELECT score_id, rank::INTEGER AS rank, feature, round_even(value, 4) AS value,
  CASE WHEN value >= 0 THEN 'positive' ELSE 'negative' END AS direction,
  CASE WHEN largest > 0 THEN abs(value) / largest ELSE 0.0 END AS relative
FROM r WHERE rank <= 8"""

_TITLE = (
    "array_to_string(list_transform(string_split(replace(feature, '_', ' '), ''), lambda ch, i: "
    "CASE WHEN i = 1 OR NOT regexp_matches(string_split(replace(feature, '_', ' '), '')[i - 1], '[[:alpha:]]') "
    "THEN upper(ch) ELSE lower(ch) END), '')"
)

LABEL_FACTORS_SQL = "WITH " + _FACTORS_CTE.strip() + f"""
SELECT score_id, rank::INTEGER AS rank, feature, {_TITLE} AS display_name FROM r WHERE rank <= 8"""

GLOBAL_IMPORTANCE_SQL = """
WITH sl AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
e AS (SELECT unnest(contributions) AS c FROM sl),
m AS (
  SELECT c.feature AS feature, sum(abs(c.value)) / (SELECT count(DISTINCT score_id) FROM sl) AS mean_abs
  FROM e GROUP BY 1
)
SELECT feature, mean_abs, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY mean_abs DESC, feature) AS rank FROM m
) WHERE rank <= 20"""

RISK_BADGES_SQL = """
WITH sl AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1)
SELECT score_id,
  CASE WHEN cancel_probability IS NULL OR delay_probability IS NULL THEN NULL
       WHEN cancel_probability * 100 > 50 THEN 'High Cancellation Risk'
       WHEN delay_probability * 100 > 60 THEN 'Likely Delayed'
       WHEN delay_probability * 100 > 35 THEN 'Possible Delay' ELSE 'On Time' END AS badge,
  CASE WHEN cancel_probability IS NULL OR delay_probability IS NULL THEN NULL
       WHEN cancel_probability * 100 > 50 THEN 'red'
       WHEN delay_probability * 100 > 60 THEN 'red'
       WHEN delay_probability * 100 > 35 THEN 'yellow' ELSE 'green' END AS color
FROM sl"""

RISK_NARRATIVES_SQL = LABELLED_DATASET_CTE + """,
sl AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
j AS (
  SELECT sl.score_id, 100 * cancel_probability AS c, 100 * delay_probability AS d, ds.*
  FROM sl LEFT JOIN ds USING (flight_id)
  WHERE cancel_probability IS NOT NULL AND delay_probability IS NOT NULL
),
n AS (
  SELECT score_id, c, d,
    CASE WHEN c > 30 THEN 'elevated' WHEN c > 10 THEN 'moderate' ELSE 'low' END AS cancel_level,
    CASE WHEN d > 50 THEN 'significant' WHEN d > 25 THEN 'moderate' ELSE 'low' END AS delay_level,
    nullif(concat_ws(', ',
      CASE WHEN coalesce(origin_wx_wind_gusts_10m > 25, false) OR coalesce(dest_wx_wind_gusts_10m > 25, false) THEN 'high wind gusts' END,
      CASE WHEN coalesce(origin_wx_visibility > 0 AND origin_wx_visibility < 5280, false)
             OR coalesce(dest_wx_visibility > 0 AND dest_wx_visibility < 5280, false) THEN 'reduced visibility' END,
      CASE WHEN coalesce(origin_wx_precipitation > 0.1, false) OR coalesce(dest_wx_precipitation > 0.1, false) THEN 'precipitation' END
    ), '') AS weather_notes
  FROM j
)
SELECT score_id, cancel_level, delay_level, weather_notes,
  'Cancellation risk ' || cancel_level || ' (' || CAST(CAST(round_even(c, 0) AS BIGINT) AS VARCHAR) || '%). Delay risk '
  || delay_level || ' (' || CAST(CAST(round_even(d, 0) AS BIGINT) AS VARCHAR) || '%).'
  || CASE WHEN weather_notes IS NULL THEN '' ELSE ' Weather: ' || weather_notes || '.' END AS narrative
FROM n"""
