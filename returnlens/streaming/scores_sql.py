"""DuckDB reference SQL for the final tables of the streams over precomputed scores."""

from returnlens.plans.common_sql import MARKETPLACE, SCORES
from returnlens.plans.evaluation_sql import COUNT_METRICS, confusion_counts
from returnlens.plans.valuation_sql import valued_customers

STREAM_CUSTOMER_VALUE = f"""
SELECT customer_id, n_transactions, p AS mean_pred_return_prob, cost AS expected_return_cost,
    clv AS clv_predicted_gbp, risk_segment
FROM {valued_customers(MARKETPLACE)}
"""

STREAM_MODEL_METRICS = f"""
SELECT *, {COUNT_METRICS} FROM (
    SELECT model, strftime(scored_at, '%Y-%m') AS month, count(*) AS n, {confusion_counts("score > 0.5")}
    FROM {SCORES} GROUP BY 1, 2
)
"""
