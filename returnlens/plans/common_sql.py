"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favour clarity over performance. They share no constants or logic with the
Spark code they validate.
"""

TEXT_FEATURES = [
    "product_category",
    "payment_method",
    "device_type",
    "customer_segment",
]
MEASURES = [
    "customer_tenure_days",
    "order_frequency_12m",
    "order_value_gbp",
    "click_depth",
    "time_on_page_seconds",
    "product_page_visits",
]
FEATURES = TEXT_FEATURES + MEASURES
COLUMNS = ["transaction_id", "customer_id", "transaction_date", *FEATURES, "returned"]
NUMERIC_COLUMNS = ["transaction_id", "customer_id", *MEASURES, "returned"]


def format_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def nan_to_null(table: str, *columns: str) -> str:
    replacements = format_each(
        "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", list(columns)
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def outside_range(columns: list[str]) -> str:
    """Build a SQL predicate that is true if any of ``columns`` is outside its allowed range."""
    conditions = format_each(
        "(feature = '{0}' AND ({0} < lo OR {0} > hi))", columns, " OR "
    )
    return f"EXISTS (SELECT 1 FROM feature_ranges WHERE {conditions})"


SHOP = nan_to_null("shop_transactions", "order_value_gbp")
FEED = nan_to_null("transaction_feed", "order_value_gbp")
MARKETPLACE = nan_to_null("marketplace_transactions", "order_value_gbp", "return_prob")
SCORES = "(SELECT * FROM trial_scores WHERE returned IN (0, 1) AND NOT isnan(score))"

LATEST_MESSAGES = f"""(
    SELECT * FROM {FEED}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

LEVELS = f"(SELECT * FROM {SHOP} UNPIVOT (level FOR feature IN ({', '.join(TEXT_FEATURES)})))"
