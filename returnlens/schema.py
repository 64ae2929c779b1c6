"""Input table schemas and the column groups used by the jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_SCHEMA = _build_schema(
    transaction_id=LongType(),
    customer_id=LongType(),
    transaction_date=DateType(),
    product_category=StringType(),
    payment_method=StringType(),
    device_type=StringType(),
    customer_segment=StringType(),
    customer_tenure_days=IntegerType(),
    order_frequency_12m=IntegerType(),
    order_value_gbp=DoubleType(),
    click_depth=IntegerType(),
    time_on_page_seconds=IntegerType(),
    product_page_visits=IntegerType(),
    returned=IntegerType(),
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.fieldNames())

TEXT_FEATURES = (
    "product_category",
    "payment_method",
    "device_type",
    "customer_segment",
)
NUMERIC_FEATURES = (
    "customer_tenure_days",
    "order_frequency_12m",
    "order_value_gbp",
    "click_depth",
    "time_on_page_seconds",
    "product_page_visits",
)
FEATURES = TEXT_FEATURES + NUMERIC_FEATURES
Z_FEATURES = tuple(f"z_{feature}" for feature in FEATURES)

# Numeric features profiled by the validation and exploration jobs, in report order.
PROFILED_FEATURES = (
    "order_value_gbp",
    "click_depth",
    "time_on_page_seconds",
    "product_page_visits",
    "customer_tenure_days",
)

TABLE_SCHEMAS = {
    "shop_transactions": TRANSACTION_SCHEMA,
    "transaction_feed": StructType(
        _build_schema(message_id=LongType(), sent_at=TimestampNTZType()).fields
        + TRANSACTION_SCHEMA.fields
    ),
    "customer_profiles": _build_schema(
        customer_id=LongType(), segment=StringType(), tenure=IntegerType()
    ),
    "csv_export_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "marketplace_transactions": _build_schema(
        transaction_id=LongType(),
        customer_id=LongType(),
        transaction_date=DateType(),
        customer_segment=StringType(),
        customer_tenure_days=IntegerType(),
        order_frequency_12m=IntegerType(),
        order_value_gbp=DoubleType(),
        returned=IntegerType(),
        return_prob=DoubleType(),
    ),
    "trial_scores": _build_schema(
        transaction_id=LongType(),
        model=StringType(),
        scored_at=TimestampNTZType(),
        score=DoubleType(),
        returned=IntegerType(),
    ),
    "feature_ranges": _build_schema(
        feature=StringType(), lo=DoubleType(), hi=DoubleType()
    ),
    "category_targets": _build_schema(
        product_category=StringType(), target_rate=DoubleType()
    ),
    "metric_targets": _build_schema(metric=StringType(), target_value=DoubleType()),
    "scorecard_weights": _build_schema(term=StringType(), weight=DoubleType()),
    "value_scenarios": _build_schema(
        scenario=StringType(),
        margin_rate=DoubleType(),
        horizon_years=DoubleType(),
        discount_rate=DoubleType(),
        return_cost_factor=DoubleType(),
        high_risk_from=DoubleType(),
        policy_effect=DoubleType(),
    ),
}
