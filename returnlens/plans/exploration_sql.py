"""DuckDB SQL equivalents of the exploration jobs."""

from returnlens.plans.common_sql import (
    LEVELS,
    MEASURES,
    SHOP,
    TEXT_FEATURES,
    format_each,
)

_PROFILED_FEATURES = [
    "order_value_gbp",
    "click_depth",
    "time_on_page_seconds",
    "product_page_visits",
    "customer_tenure_days",
]
_CORRELATED = [*_PROFILED_FEATURES, "returned"]


def _feature_values_cte(features: list[str]) -> str:
    """Build the CTEs ``features`` (feature names) and ``vals`` (non-null feature values unpivoted into ``x``)."""
    select_template = "SELECT '{0}' AS feature, returned, {0}::DOUBLE AS x FROM shop WHERE {0} IS NOT NULL"
    unpivot_sql = format_each(select_template, features, " UNION ALL ")
    return f"WITH shop AS {SHOP}, features AS (SELECT unnest({features}) AS feature), vals AS ({unpivot_sql})"


RETURN_RATE_BY_LEVEL = f"""
SELECT feature, level,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(feature, '_')], ' ') AS title,
    count(returned) AS n, avg(returned) AS return_rate,
    (SELECT avg(returned) FROM shop_transactions) AS overall_rate,
    (row_number() OVER (PARTITION BY feature ORDER BY avg(returned) DESC NULLS LAST, level))::INT AS position
FROM {LEVELS} GROUP BY feature, level
"""

CATEGORY_SEGMENT_PIVOT = """
SELECT product_category,
    avg(returned) FILTER (customer_segment = 'First_Time') AS first_time_rate,
    avg(returned) FILTER (customer_segment = 'Repeat') AS repeat_rate,
    avg(returned) FILTER (customer_segment = 'Wholesale') AS wholesale_rate,
    avg(returned) FILTER (customer_segment NOT IN ('First_Time', 'Repeat', 'Wholesale')) AS other_rate
FROM shop_transactions WHERE product_category IS NOT NULL AND customer_segment IS NOT NULL GROUP BY 1
"""

_TEXT_FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", TEXT_FEATURES, " AND ")

RETURN_RATE_CUBE = f"""
WITH shown AS (
    SELECT subset_code::INT AS subset_code, returned,
        CASE WHEN subset_code & 8 > 0 THEN product_category ELSE 'all' END AS product_category,
        CASE WHEN subset_code & 4 > 0 THEN payment_method ELSE 'all' END AS payment_method,
        CASE WHEN subset_code & 2 > 0 THEN device_type ELSE 'all' END AS device_type,
        CASE WHEN subset_code & 1 > 0 THEN customer_segment ELSE 'all' END AS customer_segment
    FROM (SELECT *, unnest(range(16)) AS subset_code FROM shop_transactions WHERE returned IS NOT NULL)
)
SELECT subset_code, product_category, payment_method, device_type, customer_segment,
    count(*) AS n, sum(returned)::BIGINT AS n_returned, avg(returned) AS return_rate,
    avg(returned) / nullif((SELECT avg(returned) FROM shop_transactions), 0) AS lift
FROM shown WHERE {_TEXT_FEATURES_NOT_NULL} GROUP BY 1, 2, 3, 4, 5
"""

NUMERIC_FEATURE_PROFILE = f"""
{_feature_values_cte(_PROFILED_FEATURES)}
SELECT feature, count(x) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
FROM features LEFT JOIN vals USING (feature) GROUP BY feature
"""

DESCRIBE_NUMERIC_COLUMNS = f"""
{_feature_values_cte([*MEASURES, "returned"])}
SELECT feature AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM features LEFT JOIN vals USING (feature) GROUP BY feature
"""

FEATURE_STATS_BY_OUTCOME = f"""
{_feature_values_cte(_PROFILED_FEATURES)}
SELECT feature, returned, upper(feature) AS heading,
    count(*) AS n, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std
FROM vals WHERE returned IS NOT NULL GROUP BY feature, returned
"""

FEATURE_HISTOGRAMS = f"""
{_feature_values_cte(_PROFILED_FEATURES)},
spans AS (
    SELECT feature, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM vals GROUP BY feature
),
binned AS (
    SELECT feature, least(floor((x - lo) * 50 / (hi - lo)), 49) AS bin, count(*) AS n
    FROM vals JOIN spans USING (feature) GROUP BY 1, 2
)
SELECT feature, bin::INT AS bin,
    lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN binned USING (feature, bin)
"""

BOX_STATS_BY_OUTCOME = f"""
{_feature_values_cte(_PROFILED_FEATURES)},
boxes AS (
    SELECT feature, returned, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM vals GROUP BY feature, returned
),
placed AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM vals JOIN boxes USING (feature, returned)
)
SELECT feature, returned, count(*) AS n, q1, median, q3,
    least(min(x) FILTER (inside), q1) AS whisker_low, greatest(max(x) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY feature, returned, q1, median, q3
"""

_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r,
        {row > column} AS lower_triangle
    FROM shop WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for row, a in enumerate(_CORRELATED) for column, b in enumerate(_CORRELATED))

CORRELATION_MATRIX = f"WITH shop AS {SHOP} {_CORRELATIONS}"

OUTCOME_CORRELATIONS = f"""
SELECT feature_a AS feature, r,
    CASE WHEN abs(r) > 0.1 THEN 'strong' WHEN r IS NOT NULL THEN 'weak' END AS strength,
    CASE WHEN r > 0 THEN 'positive' WHEN r IS NOT NULL THEN 'negative' END AS direction,
    (row_number() OVER (ORDER BY r DESC NULLS LAST, feature_a))::INT AS position
FROM ({CORRELATION_MATRIX}) WHERE feature_b = 'returned' AND feature_a <> 'returned'
"""
