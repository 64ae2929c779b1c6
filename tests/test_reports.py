"""Tests for the validation and exploration jobs and their output files."""

import pytest
from returnlens.plans import exploration
from returnlens.sources import settings
from tests.comparison import assert_same_rows
from tests.tables import SETTINGS, read_report, make_transaction, write_tables


def make_valid_transactions() -> list[dict]:
    """Build 12 valid transactions, with 2, 1 and 1 returns for first-time, repeat and wholesale customers."""
    groups = [
        ("First_Time", "Cash_on_Delivery", "Toys", 10, [1, 1, 0]),
        ("Repeat", "Credit_Card", "Fashion", 200, [1, 0, 0, 0]),
        ("Wholesale", "PayPal", "Fashion", 800, [1, 0, 0, 0, 0]),
    ]
    columns = (
        "customer_segment",
        "payment_method",
        "product_category",
        "customer_tenure_days",
        "returned",
    )
    rows = [
        dict(zip(columns, (*group, label)))
        for *group, labels in groups
        for label in labels
    ]
    return [
        make_transaction(transaction_id, **overrides)
        for transaction_id, overrides in enumerate(rows)
    ]


def test_exploratory_report_returns_five_insights_and_writes_chart_data(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", shop_transactions=make_valid_transactions()
    )
    insights = exploration.exploratory_report_job(
        spark, data_dir, str(tmp_path)
    ).collect()
    correlation = spark.read.parquet(f"{data_dir}/shop_transactions.parquet").corr(
        "customer_tenure_days", "returned"
    )
    expected = [
        (1, None, 1 / 3),
        (2, "Toys", 2 / 3),
        (3, None, 8 / 3),
        (4, None, 10 / 3),
        (5, "negative", -correlation),
    ]
    assert_same_rows([insight[:3] for insight in insights], expected)
    assert insights[1].sentence == "The category returned most is Toys, at 66.7%."
    expected_counts = {
        "histograms": 250,
        "box_stats": 10,
        "rank_tests": 5,
        "correlation_matrix": 36,
        "first_rows": 10,
    }
    assert {
        name: len(read_report(tmp_path / name)) for name in expected_counts
    } == expected_counts


def test_insight_values_are_null_for_empty_input(spark, empty_data):
    insights = exploration.exploratory_report_job(spark, empty_data).collect()
    assert [insight[:3] for insight in insights] == [
        (insight_no, None, None) for insight_no in range(1, 6)
    ]
    assert all(insight.sentence for insight in insights)
