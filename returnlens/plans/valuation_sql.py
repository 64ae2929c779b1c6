"""DuckDB SQL reference queries for the valuation jobs."""

from returnlens.plans.common_sql import MARKETPLACE
from returnlens.plans.scoring_sql import RULE_SCORED

_RISK_SEGMENT = "CASE WHEN round(p, 9) < 0.25 THEN 'Low_Risk' WHEN round(p, 9) < 0.5 THEN 'Medium_Risk' ELSE 'High_Risk' END"


def valued_customers(scored_relation: str) -> str:
    """Build a per-customer subquery with return risk ``p``, ``spend``, ``cost``, ``clv`` and the policy-adjusted values."""
    return f"""(
        SELECT customer_id, count(*) AS n_transactions, avg(returned) AS actual_rate, avg(return_prob) AS p,
            max(order_frequency_12m) AS orders, orders * avg(order_value_gbp) AS spend,
            p * spend AS cost, (0.30 * spend - cost) / 1.10 AS clv, {_RISK_SEGMENT} AS risk_segment,
            CASE WHEN risk_segment = 'High_Risk' THEN 0.8 * p ELSE p END AS p_policy,
            p_policy * spend AS cost_policy, (0.30 * spend - cost_policy) / 1.10 AS clv_policy
        FROM {scored_relation} WHERE customer_id IS NOT NULL GROUP BY customer_id
    )"""


_CUSTOMERS = valued_customers(MARKETPLACE)

CUSTOMER_ROLLUP = f"""
SELECT customer_id, count(*) AS n_transactions,
    coalesce(sum(order_value_gbp), 0) AS total_revenue_gbp, avg(order_value_gbp) AS avg_order_value_gbp,
    avg(returned) AS actual_return_rate,
    avg(return_prob) AS mean_pred_return_prob, max(return_prob) AS max_pred_return_prob,
    max(customer_tenure_days) AS tenure_days, max(order_frequency_12m) AS order_frequency_12m,
    first(customer_segment ORDER BY transaction_date NULLS LAST, transaction_id)
        FILTER (customer_segment IS NOT NULL) AS segment
FROM {MARKETPLACE} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, p AS mean_pred_return_prob, 0.30 * spend AS annual_gross_profit, cost AS expected_return_cost,
    clv AS clv_predicted_gbp, risk_segment, p_policy AS mean_pred_return_prob_policy,
    cost_policy AS expected_return_cost_policy, clv_policy AS clv_policy_gbp
FROM {_CUSTOMERS}
"""

RISK_SEGMENT_SUMMARY = f"""
SELECT risk_segment, count(*) AS customers, avg(p) AS mean_pred_return_prob,
    avg(actual_rate) AS mean_actual_return_rate, avg(clv) AS mean_clv, coalesce(sum(clv), 0) AS total_clv,
    avg(orders) AS mean_orders_12m
FROM {_CUSTOMERS} GROUP BY risk_segment
"""

PORTFOLIO_POLICY_IMPACT = f"""
SELECT count(*) AS customers, avg(clv) AS mean_clv, median(clv) AS median_clv,
    coalesce(sum(clv), 0) AS baseline_clv, coalesce(sum(clv_policy), 0) AS policy_clv,
    policy_clv - baseline_clv AS clv_change,
    coalesce(sum(cost), 0) AS baseline_cost, coalesce(sum(cost_policy), 0) AS policy_cost,
    policy_cost - baseline_cost AS cost_change
FROM {_CUSTOMERS}
"""

POLICY_IMPACT_BY_SEGMENT = f"""
SELECT risk_segment, count(*) AS customers, avg(clv) AS baseline_clv, avg(clv_policy) AS policy_clv,
    avg(cost) AS baseline_cost, avg(cost_policy) AS policy_cost,
    policy_clv - baseline_clv AS clv_change, policy_cost - baseline_cost AS cost_change
FROM {_CUSTOMERS} GROUP BY risk_segment
"""

BEST_POLICY_TARGETS = f"""
SELECT (row_number() OVER (ORDER BY round(clv_policy - clv, 6) DESC, customer_id))::INT AS position,
    customer_id, p AS mean_pred_return_prob, clv AS clv_predicted_gbp, clv_policy - clv AS clv_gain
FROM {_CUSTOMERS} WHERE clv IS NOT NULL AND round(p, 9) >= 0.5 QUALIFY position <= 100
"""

POLICY_SCENARIO_GRID = f"""
WITH cases AS (
    SELECT scenario, customer_id, coalesce(round(p, 9) >= high_risk_from, true) AS is_targeted,
        margin_rate * spend AS profit, p * spend * return_cost_factor AS cost_before,
        CASE WHEN is_targeted THEN cost_before * (1 - policy_effect) ELSE cost_before END AS cost_after,
        pow(1 + discount_rate, horizon_years) AS discount
    FROM value_scenarios LEFT JOIN {_CUSTOMERS} ON true
)
SELECT scenario, count(customer_id) FILTER (is_targeted) AS targeted_customers,
    coalesce(sum((profit - cost_before) / discount), 0) AS baseline_clv,
    coalesce(sum((profit - cost_after) / discount), 0) AS policy_clv,
    coalesce(sum(cost_before), 0) AS baseline_cost, coalesce(sum(cost_after), 0) AS policy_cost
FROM cases GROUP BY scenario
"""

RULE_BASED_SEGMENT_SUMMARY = f"""
SELECT risk_segment, count(*) AS customers, avg(p) AS mean_propensity, avg(actual_rate) AS mean_actual_return_rate,
    avg(clv) AS mean_clv, coalesce(sum(clv), 0) AS total_clv
FROM {valued_customers(RULE_SCORED)} GROUP BY risk_segment
"""

PORTFOLIO_VALUE_BY_MODEL = f"""
WITH purchases AS (SELECT DISTINCT * FROM {MARKETPLACE}),
risks AS (
    SELECT model, customer_id, avg(score) AS p
    FROM (SELECT DISTINCT * FROM trial_scores WHERE NOT isnan(score)) JOIN purchases USING (transaction_id)
    GROUP BY model, customer_id
),
spending AS (SELECT customer_id, max(order_frequency_12m) * avg(order_value_gbp) AS spend FROM purchases GROUP BY 1)
SELECT model, {_RISK_SEGMENT} AS risk_segment, count(*) AS customers, avg(p) AS mean_pred_return_prob,
    coalesce(sum(p * spend), 0) AS total_return_cost, coalesce(sum((0.30 - p) * spend / 1.10), 0) AS total_clv
FROM risks JOIN spending USING (customer_id) GROUP BY 1, 2
"""

_PURCHASES_BEFORE_2025 = (
    f"(SELECT DISTINCT * FROM {MARKETPLACE} WHERE year(transaction_date) < 2025)"
)

CUSTOMER_VALUE_BACKTEST = f"""
WITH later AS (
    SELECT customer_id, sum(order_value_gbp * (0.30 - returned) / 1.10) AS realized,
        sum(returned) AS returns, count(returned) AS decided
    FROM (SELECT DISTINCT * FROM {MARKETPLACE} WHERE year(transaction_date) = 2025) GROUP BY customer_id
)
SELECT risk_segment, count(*) AS customers, avg(p) AS mean_pred_return_prob,
    sum(returns) / nullif(sum(decided), 0) AS realized_return_rate, count(clv) AS valued_customers,
    coalesce(sum(clv), 0) AS predicted_clv, coalesce(sum(realized) FILTER (clv IS NOT NULL), 0) AS realized_clv,
    avg(abs(clv - coalesce(realized, 0))) AS mean_abs_error
FROM {valued_customers(_PURCHASES_BEFORE_2025)} LEFT JOIN later USING (customer_id) GROUP BY risk_segment
"""
