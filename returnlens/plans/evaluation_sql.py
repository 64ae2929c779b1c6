"""DuckDB reference queries for the evaluation jobs."""

from returnlens.plans.common_sql import SCORES

COUNT_METRICS = """
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
"""


def confusion_counts(predicted: str) -> str:
    return f"""
        count(*) FILTER ({predicted} AND returned = 1) AS tp,
        count(*) FILTER ({predicted} AND returned = 0) AS fp,
        count(*) FILTER (NOT {predicted} AND returned = 1) AS fn,
        count(*) FILTER (NOT {predicted} AND returned = 0) AS tn
    """


def _metrics_sql(scores: str, by: str) -> str:
    """Build a query for the six metrics per group, deriving ROC-AUC from the positive class's rank sum."""
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mean_rank
        FROM {scores}
    ),
    counted AS (
        SELECT {by}, count(*) AS n, {confusion_counts("score > 0.5")}, sum(mean_rank * returned) AS rank_sum
        FROM ranked GROUP BY {by}
    )
    SELECT {by}, n, {COUNT_METRICS},
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM counted
    """


CONFUSION_MATRICES = f"""
SELECT model, actual, predicted, count(*) FILTER (returned = actual AND (score > 0.5)::INT = predicted) AS n
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {SCORES})
GROUP BY model, actual, predicted
"""

MODEL_COMPARISON = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, model) = 1 AS is_best FROM ({_metrics_sql(SCORES, "model")})
"""

MODEL_METRIC_VALUES = f"""
SELECT model, metric, value FROM ({_metrics_sql(SCORES, "model")})
UNPIVOT (value FOR metric IN (accuracy, "precision", recall, f1, specificity, roc_auc))
"""

METRICS_VS_TARGETS = f"""
WITH best AS (
    SELECT metric, model AS best_model, value AS best_value FROM ({MODEL_METRIC_VALUES})
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, model) = 1
)
SELECT *, CASE WHEN best_value >= target_value THEN 'ACHIEVED' ELSE 'NOT MET' END AS status
FROM metric_targets LEFT JOIN best USING (metric)
"""

ROC_CURVE_POINTS = f"""
WITH points AS (
    SELECT DISTINCT model, dense_rank() OVER down AS point_no, score AS threshold,
        (sum(returned) OVER down)::BIGINT AS tp, (sum(1 - returned) OVER down)::BIGINT AS fp
    FROM {SCORES} WINDOW down AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT model, 0, NULL, 0, 0 FROM {SCORES}
)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr
FROM points
"""

ROC_CURVE_CORNERS = f"""
SELECT * FROM ({ROC_CURVE_POINTS}) WINDOW curve AS (PARTITION BY model ORDER BY point_no)
QUALIFY lag(tp) OVER curve + lead(tp) OVER curve IS DISTINCT FROM 2 * tp
    OR lag(fp) OVER curve + lead(fp) OVER curve IS DISTINCT FROM 2 * fp
"""

THRESHOLD_SWEEP = f"""
SELECT *, {COUNT_METRICS} FROM (
    SELECT model, threshold_pct, {confusion_counts("score >= threshold_pct / 100")}
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM {SCORES}) GROUP BY model, threshold_pct
)
"""

BEST_THRESHOLD = f"""
SELECT * FROM ({THRESHOLD_SWEEP}) QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) = 1
"""

PREDICTED_VS_ACTUAL_RATE = f"""
SELECT model, CASE WHEN score < 0.25 THEN 'Low_Risk' WHEN score < 0.5 THEN 'Medium_Risk' ELSE 'High_Risk' END AS band,
    count(*) AS n, avg(score) AS mean_score, avg(returned) AS actual_rate
FROM {SCORES} GROUP BY 1, 2
UNION ALL
SELECT model, 'All', count(*), avg(score), avg(returned) FROM {SCORES} GROUP BY model
"""

_SCORES_WITH_SEGMENT = f"""
{SCORES} JOIN (
    SELECT DISTINCT transaction_id, customer_segment FROM marketplace_transactions WHERE customer_segment IS NOT NULL
) USING (transaction_id)
"""

MODEL_METRICS_BY_SEGMENT = _metrics_sql(_SCORES_WITH_SEGMENT, "model, customer_segment")
