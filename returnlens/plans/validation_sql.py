"""DuckDB SQL reference queries for the validation jobs."""

from returnlens.plans.common_sql import (
    COLUMNS,
    NUMERIC_COLUMNS,
    SHOP,
    format_each,
    outside_range,
)

_MISSING_VALUES = format_each(
    "SELECT transaction_id, '{0}' AS column_name FROM shop WHERE {0} IS NULL",
    COLUMNS,
    " UNION ALL ",
)
_NUMERIC_VALUES = format_each(
    "SELECT transaction_id, '{0}' AS feature, {0}::DOUBLE AS x FROM shop",
    NUMERIC_COLUMNS,
    " UNION ALL ",
)
_IS_INCOMPLETE = format_each("{0} IS NULL", COLUMNS, " OR ")

DATASET_OVERVIEW = """
SELECT count(*) AS n_rows, 14 AS n_columns,
    count(DISTINCT transaction_id) AS n_transaction_ids, count(DISTINCT customer_id) AS n_customers,
    count(customer_id) / nullif(n_customers, 0) AS rows_per_customer,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date, avg(returned) AS return_rate
FROM shop_transactions
"""

MISSING_VALUE_COUNTS = f"""
WITH shop AS {SHOP}, gaps AS ({_MISSING_VALUES})
SELECT column_name, count(transaction_id) AS n_missing,
    n_missing / nullif((SELECT count(*) FROM shop), 0) AS missing_share,
    CASE WHEN n_missing = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT unnest({COLUMNS}) AS column_name) LEFT JOIN gaps USING (column_name) GROUP BY column_name
"""

DUPLICATE_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS n_rows, count(*) - 1 AS n_surplus
FROM shop_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

FEATURE_RANGE_CHECKS = f"""
WITH shop AS {SHOP}, numbers AS ({_NUMERIC_VALUES})
SELECT feature, lo, hi, min(x) AS actual_min, max(x) AS actual_max,
    count(*) FILTER (x < lo) AS n_below, count(*) FILTER (x > hi) AS n_above,
    CASE WHEN n_below + n_above = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM feature_ranges LEFT JOIN numbers USING (feature)
WHERE list_contains({NUMERIC_COLUMNS}, feature) GROUP BY feature, lo, hi
"""

QUARANTINE_INVALID_TRANSACTIONS = f"""
WITH shop AS {SHOP}, gaps AS ({_MISSING_VALUES}), numbers AS ({_NUMERIC_VALUES})
SELECT transaction_id, 'missing' AS problem, column_name, count(*) AS n_rows FROM gaps GROUP BY 1, 3
UNION ALL
SELECT transaction_id, 'out_of_range', feature, count(*)
FROM numbers JOIN feature_ranges USING (feature) WHERE x < lo OR x > hi GROUP BY 1, 3
UNION ALL
SELECT transaction_id, 'repeated', 'transaction_id', count(*) FROM shop GROUP BY 1 HAVING count(*) > 1
"""

CATEGORY_RATE_VS_TARGET = """
SELECT product_category, count(*) AS n_rows, avg(returned) AS actual_rate,
    coalesce(max(c.target_rate), 0.15) AS target_rate, avg(returned) - coalesce(max(c.target_rate), 0.15) AS diff
FROM shop_transactions LEFT JOIN category_targets c USING (product_category)
WHERE product_category IS NOT NULL GROUP BY product_category
"""

BUSINESS_RULE_CHECKS = """
SELECT avg(returned) FILTER (payment_method = 'Cash_on_Delivery') AS cod_rate,
    avg(returned) FILTER (payment_method IS DISTINCT FROM 'Cash_on_Delivery') AS other_rate,
    cod_rate / nullif(other_rate, 0) AS cod_ratio,
    CASE WHEN cod_rate > other_rate THEN 'EXPECTED' ELSE 'UNEXPECTED' END AS payment_verdict,
    avg(returned) FILTER (customer_segment = 'First_Time') AS first_time_rate,
    avg(returned) FILTER (customer_segment = 'Repeat') AS repeat_rate,
    avg(returned) FILTER (customer_segment = 'Wholesale') AS wholesale_rate,
    first_time_rate / nullif(repeat_rate, 0) AS first_to_repeat_ratio,
    CASE WHEN first_time_rate > repeat_rate AND repeat_rate > wholesale_rate
        THEN 'CONFIRMED' ELSE 'NOT CONFIRMED' END AS segment_verdict
FROM shop_transactions
"""

CLASS_BALANCE = """
SELECT count(*) FILTER (returned = 0) AS n_kept, count(*) FILTER (returned = 1) AS n_returned,
    count(*) - n_kept - n_returned AS n_unknown,
    n_kept / nullif(n_kept + n_returned, 0) AS kept_share,
    n_returned / nullif(n_kept + n_returned, 0) AS returned_share,
    n_kept / nullif(n_returned, 0) AS imbalance_ratio,
    CASE WHEN n_returned = 0 OR imbalance_ratio > 10 THEN 'SEVERE'
        WHEN imbalance_ratio >= 1.5 THEN 'MODERATE' ELSE 'BALANCED' END AS status
FROM shop_transactions
"""

CUSTOMER_PROFILE_CONFLICTS = """
SELECT t.customer_id, count(p.customer_id) > 0 AS has_profile, count(*) AS n_rows,
    count(*) FILTER (customer_segment <> segment) AS n_segment_conflicts,
    count(*) FILTER (customer_tenure_days <> tenure) AS n_tenure_conflicts
FROM shop_transactions t LEFT JOIN customer_profiles p ON t.customer_id = p.customer_id
WHERE t.customer_id IS NOT NULL GROUP BY t.customer_id
HAVING NOT has_profile OR n_segment_conflicts > 0 OR n_tenure_conflicts > 0
"""

MONTHLY_VALIDATION_SCORECARD = f"""
SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS month, count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers, count(*) - count(DISTINCT transaction_id) AS n_surplus,
    count(*) FILTER ({_IS_INCOMPLETE}) AS n_incomplete, count(*) FILTER (is_outside) AS n_out_of_range,
    avg(returned) AS return_rate,
    count(*) FILTER (returned = 0) / nullif(count(*) FILTER (returned = 1), 0) AS imbalance_ratio
FROM (SELECT *, {outside_range(NUMERIC_COLUMNS)} AS is_outside FROM {SHOP}) GROUP BY 1
"""
