"""Tests that compare job results and output files with hand-calculated values."""

from datetime import date, datetime

import pandas as pd
import pytest

from returnlens.operators.features import FeatureSpace
from returnlens.plans import evaluation, exploration
from tests.comparison import assert_same_rows
from tests.tables import read_report, make_transaction, write_tables


def make_purchase(
    transaction_id: int,
    customer_id: int,
    order_value: float,
    return_prob: float | None,
    transaction_date: date,
    **overrides: object
) -> dict:
    base_fields = {
        "customer_id": customer_id,
        "order_value_gbp": order_value,
        "order_frequency_12m": 11,
        "transaction_date": transaction_date,
    }
    return make_transaction(
        transaction_id, return_prob=return_prob, **base_fields | overrides
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write tables where customers 1-4 spend 1,100, 2,200, 110 and 110 a year, with return risk 0.1, 0.5, 0.8 and null."""
    year_end = date(2024, 12, 31)
    new_year = date(2025, 1, 1)
    marketplace_rows = [
        make_purchase(1, 1, 50.0, 0.2, year_end),
        make_purchase(2, 1, 150.0, 0.0, new_year, order_frequency_12m=2, returned=1),
        make_purchase(3, 2, 200.0, 0.5, year_end),
        *[make_purchase(4, 2, 200.0, 0.5, new_year)] * 2,
        make_purchase(5, 3, 10.0, 0.8, new_year),
        make_purchase(6, 4, 10.0, None, year_end),
    ]
    depths = [0, 1, 2, 99, 100, 100]
    shop_rows = [
        make_transaction(i, click_depth=depth, returned=int(i < 2))
        for i, depth in enumerate(depths)
    ]
    shop_rows += [
        shop_rows[0],
        make_transaction(9, product_category="Books", click_depth=None),
    ]
    scores = [(0.29, 1), (0.5, 0), (0.57, 1), (0.9, 0), (0.05, 0)]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        shop_transactions=shop_rows,
        marketplace_transactions=marketplace_rows,
        trial_scores=[
            (i, "a", datetime(2025, 1, 1), *score) for i, score in enumerate(scores)
        ],
        value_scenarios=[("strict", 0.5, 2.0, 1.0, 0.5, 0.6, 1.0)],
    )


def test_score_equal_to_threshold_predicts_return(spark, data_dir):
    sweep = {
        row.threshold_pct: (row.tp, row.fp)
        for row in evaluation.threshold_sweep(spark, data_dir).collect()
    }
    expected = {
        10: (2, 2),
        29: (2, 2),
        30: (1, 2),
        50: (1, 2),
        51: (1, 1),
        57: (1, 1),
        58: (0, 1),
        90: (0, 1),
    }
    assert len(sweep) == 81 and expected.items() <= sweep.items()


def test_model_comparison_writes_expected_report(spark, data_dir, tmp_path):
    evaluation.model_comparison(spark, data_dir, str(tmp_path))
    report_rows = read_report(tmp_path / "model_comparison").itertuples(index=False)
    assert_same_rows(report_rows, [("a", 5, 0.6, 0.5, 0.5, 0.5, 2 / 3, 0.5, True)])


def test_histogram_bins_are_left_closed_and_last_includes_upper_bound(spark, data_dir):
    non_empty_bins = (
        exploration.feature_histograms(spark, data_dir).where("n > 0").collect()
    )
    depth_bins = [row[1:] for row in non_empty_bins if row.feature == "click_depth"]
    assert_same_rows(
        depth_bins, [(0, 0.0, 2.0, 3), (1, 2.0, 4.0, 1), (49, 98.0, 100.0, 3)]
    )
    assert_same_rows(
        [row[1:] for row in non_empty_bins if row.feature == "order_value_gbp"],
        [(25, 50.0, 50.02, 8)],
    )
