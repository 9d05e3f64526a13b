"""Fixed-score rules: baselines that score orders without training.

``estimate_28`` scores an order by its promised window (days from purchase to
the estimate, over 28) and calls it on time above 0.5; ``always_on_time``
calls every order on time with score 1.  They give every metric a baseline
value that does not depend on training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.plans.features import LABEL, ORDER_FEATURES_SQL


def estimate_scores(features: DataFrame) -> DataFrame:
    """Scored rows of ``estimate_28``: ``order_id, label, score, prediction``."""
    s = F.coalesce(F.col("time_to_estimated_days"), F.lit(0)).cast("double") / F.lit(28.0)
    return features.select(
        "order_id", F.col(LABEL).alias("label"), s.alias("score"),
        F.when(s > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def always_on_time_scores(features: DataFrame) -> DataFrame:
    """Scored rows of ``always_on_time``."""
    return features.select(
        "order_id", F.col(LABEL).alias("label"), F.lit(1.0).alias("score"),
        F.lit(1).cast("int").alias("prediction"),
    )


def rule_scores(features: DataFrame) -> DataFrame:
    """Scored rows of both rules, with a ``model`` column."""
    return estimate_scores(features).withColumn("model", F.lit("estimate_28")).unionByName(
        always_on_time_scores(features).withColumn("model", F.lit("always_on_time"))
    )


ESTIMATE_SCORES_SQL = f"""
SELECT order_id, on_time AS label, coalesce(time_to_estimated_days, 0) / 28.0 AS score,
       CASE WHEN coalesce(time_to_estimated_days, 0) / 28.0 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM ({ORDER_FEATURES_SQL}) f
"""

RULE_SCORES_SQL = f"""
SELECT 'estimate_28' AS model, * FROM ({ESTIMATE_SCORES_SQL}) e
UNION ALL
SELECT 'always_on_time' AS model, order_id, on_time AS label, 1.0 AS score, 1 AS prediction
FROM ({ORDER_FEATURES_SQL}) f
"""


def _counts_sql(scored: str, by: str = "") -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM ({scored}) s {group}
"""


def _rates_sql(scored: str, by: str = "") -> str:
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM ({_counts_sql(scored, by)}) c
"""


def _auc_sql(scored: str, by: str = "") -> str:
    part = f"PARTITION BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {sel}CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM (
  SELECT *, coalesce(sum(neg) OVER ({part} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS neg_below
  FROM (SELECT {sel}score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM ({scored}) s GROUP BY {sel}score) g
) r {group}
"""


def _roc_sql(scored: str) -> str:
    return f"""
WITH g AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ({scored}) s GROUP BY score
), t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g), c AS (
  SELECT score AS threshold,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
  FROM g
  UNION ALL SELECT NULL, 0, 0
)
SELECT threshold, CAST(fp AS BIGINT) AS fp, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS DOUBLE) / nullif(t.n, 0) AS fpr, CAST(tp AS DOUBLE) / nullif(t.p, 0) AS tpr
FROM c, t
"""


ACCURACY_SQL = f"SELECT accuracy FROM ({_rates_sql(ESTIMATE_SCORES_SQL)}) r"
PRECISION_SQL = f"SELECT precision FROM ({_rates_sql(ESTIMATE_SCORES_SQL)}) r"
RECALL_SQL = f"SELECT recall FROM ({_rates_sql(ESTIMATE_SCORES_SQL)}) r"
F1_SQL = f"SELECT f1 FROM ({_rates_sql(ESTIMATE_SCORES_SQL)}) r"
ROC_AUC_SQL = _auc_sql(ESTIMATE_SCORES_SQL)

CONFUSION_MATRIX_SQL = f"""
SELECT label, prediction, n FROM ({_counts_sql(ESTIMATE_SCORES_SQL)}) c,
LATERAL (VALUES (0, 0, c.tn), (0, 1, c.fp), (1, 0, c.fn), (1, 1, c.tp)) v(label, prediction, n)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_counts_sql(ESTIMATE_SCORES_SQL)}), s AS (
  SELECT coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS p0,
         coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS r0,
         coalesce(CAST(2 * tn AS DOUBLE) / nullif(2 * tn + fn + fp, 0), 0.0) AS f0, tn + fp AS s0,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p1,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r1,
         coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1, tp + fn AS s1,
         CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS acc, tp + fp + fn + tn AS n
  FROM c)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM s
UNION ALL SELECT '1', p1, r1, f1, s1 FROM s
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM s
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM s
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM s
"""

ROC_CURVE_SQL = _roc_sql(ESTIMATE_SCORES_SQL)

ROC_CURVE_THINNED_SQL = f"""
WITH r AS ({ROC_CURVE_SQL}), p AS (
  SELECT *, lag(fp) OVER w AS pfp, lead(fp) OVER w AS nfp, lag(tp) OVER w AS ptp, lead(tp) OVER w AS ntp
  FROM r WHERE threshold IS NOT NULL WINDOW w AS (ORDER BY threshold DESC)
)
SELECT threshold, fp, tp, fpr, tpr FROM p
WHERE pfp IS NULL OR nfp IS NULL OR pfp - 2 * fp + nfp <> 0 OR ptp - 2 * tp + ntp <> 0
UNION ALL SELECT threshold, fp, tp, fpr, tpr FROM r WHERE threshold IS NULL
"""

MODEL_COMPARISON_SQL = f"""
SELECT r.model, r.accuracy, r.precision, r.recall, r.f1, a.roc_auc
FROM ({_rates_sql(RULE_SCORES_SQL, 'model')}) r JOIN ({_auc_sql(RULE_SCORES_SQL, 'model')}) a ON r.model = a.model
"""

EVALUATION_TABLE_COUNTS_SQL = f"""
SELECT 'classification_report' AS table_name, model, CAST(5 AS BIGINT) AS n_rows
FROM (SELECT DISTINCT model FROM ({RULE_SCORES_SQL}) s) m
UNION ALL SELECT 'confusion_matrix', model, 4 FROM (SELECT DISTINCT model FROM ({RULE_SCORES_SQL}) s) m
UNION ALL SELECT 'roc_curve', model, count(DISTINCT score) + 1 FROM ({RULE_SCORES_SQL}) s GROUP BY model
"""
