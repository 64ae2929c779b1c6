"""DuckDB SQL equivalents of the maintenance jobs."""

from returnlens.plans.common_sql import LATEST_MESSAGES, SHOP

ATTACH_CUSTOMER_PROFILE = f"""
SELECT t.* REPLACE (p.segment AS customer_segment, p.tenure AS customer_tenure_days)
FROM {SHOP} t JOIN customer_profiles p ON t.customer_id = p.customer_id
"""

DERIVE_CUSTOMER_HISTORY_FEATURES = """
SELECT *,
    (transaction_date - min(transaction_date) OVER (PARTITION BY customer_id))::INT AS tenure_days,
    count(*) OVER (
        PARTITION BY customer_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW
    ) AS orders_12m
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date FROM shop_transactions)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
"""

MERGE_FEED_INTO_TRANSACTIONS = f"""
SELECT DISTINCT *, 'kept' AS action FROM {SHOP}
WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_feed)
UNION ALL
SELECT * EXCLUDE (message_id, sent_at),
    CASE WHEN transaction_id IN (SELECT transaction_id FROM shop_transactions) THEN 'updated' ELSE 'inserted' END
FROM {LATEST_MESSAGES}
"""

REFRESH_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS n_transactions,
    coalesce(sum(order_value_gbp), 0) AS total_revenue_gbp, avg(order_value_gbp) AS avg_order_value_gbp,
    avg(returned) AS actual_return_rate,
    max(customer_tenure_days) AS tenure_days, max(order_frequency_12m) AS order_frequency_12m
FROM ({MERGE_FEED_INTO_TRANSACTIONS}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
