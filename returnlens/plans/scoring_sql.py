"""DuckDB SQL equivalents of the scoring jobs that do not require a trained model."""

from returnlens.plans.common_sql import FEATURES, SHOP, format_each
from returnlens.plans.preparation_sql import STANDARDIZED_FEATURE_MATRIX

RULE_SCORED = f"""(
    SELECT *, least(0.70, coalesce(target_rate, 0.15)
        * CASE customer_segment WHEN 'First_Time' THEN 1.4 WHEN 'Wholesale' THEN 0.3 ELSE 1 END
        * CASE WHEN payment_method = 'Cash_on_Delivery' THEN 1.5 ELSE 1 END
        * CASE WHEN device_type = 'Mobile' THEN 1.1 ELSE 1 END
        * CASE WHEN click_depth <= 3 THEN 1.2 ELSE 1 END
        * CASE WHEN time_on_page_seconds < 60 THEN 1.15 ELSE 1 END) AS return_prob
    FROM {SHOP} LEFT JOIN category_targets USING (product_category)
)"""

RULE_RETURN_PROPENSITY = (
    f"SELECT transaction_id, customer_id, return_prob AS propensity FROM {RULE_SCORED}"
)

_WEIGHT = "coalesce((SELECT weight FROM scorecard_weights WHERE term = '{0}'), 0)"
_LOG_ODDS = _WEIGHT.format("intercept") + format_each(
    " + z_{0} * " + _WEIGHT, FEATURES, ""
)

LINEAR_SCORECARD = f"""
SELECT *, (pred_return_prob > 0.5)::INT AS prediction
FROM (SELECT transaction_id, 1 / (1 + exp(-({_LOG_ODDS}))) AS pred_return_prob FROM ({STANDARDIZED_FEATURE_MATRIX}))
"""
