"""DuckDB SQL equivalents of the preparation jobs."""

from returnlens.plans.common_sql import (
    FEATURES,
    FEED,
    LEVELS,
    SHOP,
    TEXT_FEATURES,
    format_each,
)

_FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", FEATURES, " AND ")
_ENCODED_COLUMNS = format_each(
    "(SELECT code FROM codes WHERE feature = '{0}' AND level = {0}) AS {0}",
    TEXT_FEATURES,
)
_MOMENTS = format_each(
    "coalesce(avg({0}), 0) AS mean_{0}, CASE WHEN min({0}) < max({0}) THEN stddev_pop({0}) ELSE 1 END AS std_{0}",
    FEATURES,
)
_Z_SCORES = format_each("({0} - mean_{0}) / std_{0} AS z_{0}", FEATURES)
_Z_SCORES_IF_OK = format_each(
    "CASE WHEN status = 'ok' THEN ({0} - mean_{0}) / std_{0} END AS z_{0}", FEATURES
)

_COMPLETE_TRANSACTIONS = f"(SELECT DISTINCT * FROM {SHOP} WHERE returned IS NOT NULL AND {_FEATURES_NOT_NULL})"

CATEGORY_CODES = f"""
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INT AS code, count(*) AS n_rows
FROM {LEVELS} GROUP BY feature, level
"""

_FIT_CTES = f"""
WITH codes AS ({CATEGORY_CODES}),
coded AS (SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM {_COMPLETE_TRANSACTIONS}),
moments AS (SELECT {_MOMENTS} FROM coded)
"""

STANDARDIZED_FEATURE_MATRIX = (
    f"{_FIT_CTES} SELECT transaction_id, {_Z_SCORES}, returned FROM coded, moments"
)

PREPARE_NEW_TRANSACTIONS = f"""
{_FIT_CTES},
messages AS (SELECT DISTINCT *, {_FEATURES_NOT_NULL} AS is_complete FROM {FEED}),
flagged AS (
    SELECT *, CASE WHEN NOT is_complete THEN 'missing_feature' WHEN {_FEATURES_NOT_NULL} THEN 'ok'
        ELSE 'unseen_level' END AS status
    FROM (SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM messages)
)
SELECT message_id, transaction_id, status, {_Z_SCORES_IF_OK} FROM flagged, moments
"""

CLASS_WEIGHTS = f"""
SELECT transaction_id, returned,
    count(*) OVER () / count(DISTINCT returned) OVER () / count(*) OVER (PARTITION BY returned) AS balanced_weight,
    CASE WHEN returned = 1 THEN sum(1 - returned) OVER () / sum(returned) OVER () ELSE 1 END AS positive_weight
FROM {_COMPLETE_TRANSACTIONS}
"""
