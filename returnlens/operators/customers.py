"""Enrich transactions with customer attributes from the profile table or from purchase history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from returnlens.operators.joins import lookup_join
from returnlens.workspace import materialize

DAYS_PER_YEAR = 365


def join_profiles(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Overwrite segment and tenure from the customer's profile, dropping transactions with no matching profile."""
    updates = {
        "customer_segment": col("segment"),
        "customer_tenure_days": col("tenure"),
    }
    return (
        lookup_join(transactions, profiles, ["customer_id"])
        .withColumns(updates)
        .select(*transactions.columns)
    )


def history_features(transactions: DataFrame) -> DataFrame:
    """Compute days since first purchase and trailing-year order count for each purchase with a customer and date.

    The trailing year ends on the purchase date and includes that entire day. The window runs over daily
    aggregates rather than purchases, so its size is bounded by the date range even for a shared guest account.
    """
    daily_keys = ["customer_id", "transaction_date"]
    purchases = materialize(
        transactions.select("transaction_id", *daily_keys).dropna().distinct()
    )
    epoch_day = unix_date("transaction_date")
    customer_window = Window.partitionBy("customer_id").orderBy(epoch_day)
    daily_features = (
        purchases.groupBy(*daily_keys)
        .agg(count("*").alias("orders"))
        .select(
            *daily_keys,
            (epoch_day - F.min(epoch_day).over(customer_window)).alias("tenure_days"),
            F.sum("orders")
            .over(customer_window.rangeBetween(1 - DAYS_PER_YEAR, 0))
            .alias("orders_12m"),
        )
    )
    enriched = lookup_join(purchases, materialize(daily_features), daily_keys)
    return enriched.select(*purchases.columns, "tenure_days", "orders_12m")
