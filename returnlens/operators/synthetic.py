"""Generate synthetic customers and transactions with known return behaviour for testing jobs and models."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, exp, greatest, least, lit, rint

from returnlens.functions.common import map_lookup
from returnlens.functions.draws import DEFAULT_SEED, RowRandom
from returnlens.functions.risk import rule_propensity
from returnlens.operators.joins import lookup_join
from returnlens.operators.ordering import shuffle_rows
from returnlens.schema import TRANSACTION_SCHEMA
from returnlens.workspace import materialize

# Distribution parameters for the synthetic data. Shares sum to 1 and ranges are inclusive.
PURCHASES_PER_CUSTOMER = 10
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 30)
SEGMENT_SHARES = {"First_Time": 0.40, "Repeat": 0.50, "Wholesale": 0.10}
TENURE_DAYS = {"First_Time": (1, 89), "Repeat": (90, 729), "Wholesale": (365, 1094)}
ORDERS_PER_YEAR = {"First_Time": (1, 1), "Repeat": (3, 19), "Wholesale": (20, 49)}
LEVEL_SHARES = {
    "product_category": {"Fashion": 0.45, "Electronics": 0.35, "Home_Garden": 0.20},
    "payment_method": {"Credit_Card": 0.60, "PayPal": 0.30, "Cash_on_Delivery": 0.10},
    "device_type": {"Mobile": 0.45, "Desktop": 0.35, "Tablet": 0.20},
}
BROWSING_RANGES = {
    "click_depth": (1, 10),
    "time_on_page_seconds": (5, 300),
    "product_page_visits": (1, 20),
}
ORDER_VALUE_LOG_MEAN = 4.5
ORDER_VALUE_LOG_DEVIATION = 0.8
LOWEST_ORDER_VALUE = 10.0
HIGHEST_ORDER_VALUE = 1000.0
BASE_RETURN_RATES = {"Fashion": 0.30, "Electronics": 0.15, "Home_Garden": 0.20}


def _integer_by_segment(
    rng: RowRandom, stream: str, ranges: Mapping[str, tuple[int, int]]
) -> Column:
    bounds = map_lookup(
        "segment",
        {segment: list(value_range) for segment, value_range in ranges.items()},
    )
    return rng.integer(stream, bounds[0], bounds[1]).cast("int")


def generate_profiles(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each ``customer_id`` a random segment and a tenure within that segment's range."""
    rng = RowRandom(seed, "customer_id")
    segmented = customers.select(
        "customer_id", rng.choice("segment", SEGMENT_SHARES).alias("segment")
    )
    return segmented.withColumn(
        "tenure", _integer_by_segment(rng, "tenure", TENURE_DAYS)
    )


def generate_transactions(
    profiles: DataFrame,
    seed: int = DEFAULT_SEED,
    per_customer: int = PURCHASES_PER_CUSTOMER,
) -> DataFrame:
    """Generate labelled transactions, sampling customers uniformly from profiles with a known segment."""
    eligible = profiles.where(col("segment").isin(*SEGMENT_SHARES))
    customers = materialize(
        shuffle_rows(
            eligible, [], RowRandom(seed, "customer_id").bits("place"), ["customer_id"]
        )
    )
    n_customers = customers.count()

    rng = RowRandom(seed, "transaction_id")
    ids = profiles.sparkSession.range(1, n_customers * per_customer + 1).toDF(
        "transaction_id"
    )
    transactions = lookup_join(
        ids.withColumn("place", rng.integer("buyer", 0, n_customers - 1)),
        customers,
        ["place"],
    )

    day_offset = rng.integer("day", 0, (LAST_DAY - FIRST_DAY).days).cast("int")
    amount = exp(
        ORDER_VALUE_LOG_MEAN + ORDER_VALUE_LOG_DEVIATION * rng.normal("order_value")
    )
    clipped_amount = greatest(
        lit(LOWEST_ORDER_VALUE), least(amount, lit(HIGHEST_ORDER_VALUE))
    )
    with_features = transactions.withColumns(
        {
            "transaction_date": date_add(lit(FIRST_DAY), day_offset),
            "customer_segment": col("segment"),
            "customer_tenure_days": col("tenure"),
            "order_frequency_12m": _integer_by_segment(
                rng, "frequency", ORDERS_PER_YEAR
            ),
            "order_value_gbp": rint(clipped_amount * 100) / 100,
            **{
                name: rng.choice(name, weights)
                for name, weights in LEVEL_SHARES.items()
            },
            **{
                name: rng.integer(name, *bounds)
                for name, bounds in BROWSING_RANGES.items()
            },
        }
    )
    labelled = with_features.withColumn(
        "returned", rng.uniform("outcome") < rule_propensity(BASE_RETURN_RATES)
    )
    return labelled.select(
        *[col(field.name).cast(field.dataType) for field in TRANSACTION_SCHEMA]
    )
