import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from returnlens.operators import synthetic
from returnlens.plans import synthesis
from tests.tables import read_report, write_tables


@pytest.fixture(scope="module")
def drawn(spark) -> pd.DataFrame:
    profiles_df = synthetic.generate_profiles(
        spark.range(1, 12_001).toDF("customer_id")
    )
    return synthetic.generate_transactions(profiles_df).toArrow().to_pandas()


def assert_mean(values: pd.Series, expected: float) -> None:
    assert values.mean() == pytest.approx(
        expected, abs=4 * values.std() / math.sqrt(len(values)) + 1e-12
    )


def assert_uniform(values: pd.Series, low: int, high: int) -> None:
    assert values.between(low, high).all()
    assert_mean(values, (low + high) / 2)


def test_customers_match_configured_distributions(drawn):
    customers = drawn.drop_duplicates(
        ["customer_id", "customer_segment", "customer_tenure_days"]
    )
    assert customers.customer_id.is_unique
    assert (
        len(drawn)
        == 120_000
        == drawn.transaction_id.nunique()
        == drawn.transaction_id.max()
    )
    assert drawn.customer_id.value_counts().var() == pytest.approx(10, rel=0.1)
    for segment, share in synthetic.SEGMENT_SHARES.items():
        in_segment = customers.customer_segment == segment
        assert_mean(in_segment, share)
        assert_uniform(
            customers[in_segment].customer_tenure_days, *synthetic.TENURE_DAYS[segment]
        )
        order_frequency = drawn[drawn.customer_segment == segment].order_frequency_12m
        assert_uniform(order_frequency, *synthetic.ORDERS_PER_YEAR[segment])


def test_transaction_features_match_distributions_and_are_uncorrelated(drawn):
    for feature, shares in synthetic.LEVEL_SHARES.items():
        for level, share in shares.items():
            assert_mean(drawn[feature] == level, share)
    for feature, bounds in synthetic.BROWSING_RANGES.items():
        assert_uniform(drawn[feature], *bounds)
    assert (drawn.transaction_date.min(), drawn.transaction_date.max()) == (
        date(2024, 1, 1),
        date(2025, 12, 30),
    )
    order_values = drawn.order_value_gbp
    assert (order_values.min(), order_values.max()) == (
        10,
        1000,
    ) and order_values.equals(order_values.round(2))
    assert_mean(order_values < math.exp(4.5), 0.5)
    assert_mean(order_values < math.exp(4.5 + 0.8), 0.8413)
    correlations = drawn[
        ["transaction_id", "customer_id", "order_value_gbp", *synthetic.BROWSING_RANGES]
    ].corr()
    assert np.abs(correlations - np.eye(6)).max(axis=None) < 4 / math.sqrt(len(drawn))


def test_return_rates_match_generation_rules(drawn):
    assert drawn.returned.mean() == pytest.approx(0.2957, abs=0.006)
    rates_by_category = drawn.groupby("product_category").returned.mean().to_dict()
    assert rates_by_category == pytest.approx(
        {"Fashion": 0.389, "Electronics": 0.195, "Home_Garden": 0.261}, abs=0.011
    )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(seed: int, num_partitions: int) -> list:
        profiles_df = synthetic.generate_profiles(
            spark.range(0, 30, numPartitions=num_partitions).toDF("customer_id"), seed
        )
        return sorted(synthetic.generate_transactions(profiles_df, seed).collect())

    assert generate_rows(42, 1) == generate_rows(42, 7) != generate_rows(43, 7)


def test_synthetic_table_skips_unknown_segments_and_writes_outputs(spark, tmp_path):
    profiles = [
        (1, "Repeat", None),
        (2, "repeat", 5),
        (3, None, 5),
        (4, "Wholesale", 400),
    ]
    data_dir = write_tables(tmp_path / "in", customer_profiles=profiles)
    transactions_df = synthesis.synthetic_transaction_table(
        spark, data_dir, str(tmp_path)
    )
    customers = transactions_df.select(
        "customer_id", "customer_segment", "customer_tenure_days"
    ).collect()
    assert len(customers) == 20 and set(customers) == {profiles[0], profiles[3]}
    assert read_report(
        tmp_path / "transactions_csv"
    ).transaction_date.is_monotonic_increasing
    assert read_report(tmp_path / "overview").n_rows.tolist() == [20]


def test_synthetic_data_passes_validation(spark, medium_data):
    summary = synthesis.validate_synthetic_data(spark, medium_data).collect()
    assert [row.status for row in summary] == [
        "PASS",
        "PASS",
        "INFO",
        "PASS",
        "MODERATE",
        "INFO",
    ]
    assert summary[4].measure == pytest.approx(2.4, abs=0.15)
