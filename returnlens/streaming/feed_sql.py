"""DuckDB reference SQL for the final tables of the feed streams."""

from returnlens.plans.common_sql import (
    COLUMNS,
    FEED,
    LATEST_MESSAGES,
    NUMERIC_COLUMNS,
    format_each,
    outside_range,
)

_IS_INCOMPLETE = format_each(
    "{0} IS NULL", [name for name in COLUMNS if name != "returned"], " OR "
)

STREAM_LATEST_TRANSACTIONS = f"""
SELECT {", ".join(COLUMNS)}, message_id, sent_at, n_messages
FROM {LATEST_MESSAGES}
JOIN (SELECT transaction_id, count(DISTINCT message_id) AS n_messages FROM transaction_feed GROUP BY 1)
    USING (transaction_id)
"""

STREAM_QUALITY_MONITOR = f"""
SELECT sent_at::DATE AS sent_date, count(DISTINCT message_id) AS n_messages, count(*) - n_messages AS n_redelivered,
    count(DISTINCT message_id) FILTER ({_IS_INCOMPLETE}) AS n_incomplete,
    count(DISTINCT message_id) FILTER (is_outside) AS n_out_of_range,
    CASE WHEN n_redelivered + n_incomplete + n_out_of_range = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT *, {outside_range(["message_id", *NUMERIC_COLUMNS])} AS is_outside FROM {FEED}) GROUP BY 1
"""

STREAM_RETURN_RATES = f"""
SELECT product_category, count(*) AS n_transactions, count(*) - count(returned) AS n_pending,
    avg(returned) AS return_rate, coalesce(max(c.target_rate), 0.15) AS target_rate
FROM {LATEST_MESSAGES} LEFT JOIN category_targets c USING (product_category)
WHERE product_category IS NOT NULL GROUP BY product_category
"""
