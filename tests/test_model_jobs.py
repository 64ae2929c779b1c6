"""Tests for the results, written outputs and predictive performance of the model training jobs."""

import inspect
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from returnlens.models.learners import Boosting, RandomForest
from returnlens.plans import decisions, scoring, training
from returnlens.schema import FEATURES
from returnlens.sources.tables import read_table
from returnlens.streaming import scores as live
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import (
    add_file,
    make_message,
    read_report,
    make_transaction,
    write_tables,
)


@pytest.fixture(scope="module")
def scoring_run(spark, medium_data, tmp_path_factory) -> Path:
    """Run the scoring job and return the directory containing its ``model``, report and ``scores`` result."""
    output_dir = tmp_path_factory.mktemp("scoring")
    scoring.score_with_saved_model(spark, medium_data, str(output_dir)).write.parquet(
        str(output_dir / "scores")
    )
    return output_dir


def test_saved_model_scores_all_rows_with_complete_features(medium_data, scoring_run):
    transactions_pdf = pd.read_parquet(
        f"{medium_data}/shop_transactions.parquet"
    ).sort_values("transaction_id")
    scores_pdf = pd.read_parquet(scoring_run / "scores").sort_values("transaction_id")
    is_complete = transactions_pdf[list(FEATURES)].notna().all(axis=1)
    assert (
        list(scores_pdf.scored)
        == list(scores_pdf.pred_return_prob.notna())
        == list(is_complete)
    )
    assert (
        brute_force.roc_auc(
            scores_pdf.pred_return_prob[scores_pdf.scored],
            scores_pdf.returned[scores_pdf.scored],
        )
        > 0.65
    )
    report = read_report(scoring_run / "predicted_vs_actual").iloc[0]
    assert report.mean_pred_return_prob == pytest.approx(
        report.actual_return_rate, abs=0.01
    )


def test_resumed_stream_reuses_model_from_first_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    for run_index, label in enumerate([1, 0]):
        add_file(
            Path(data_dir),
            "shop_transactions",
            [make_transaction(run_index, returned=label)],
        )
        add_file(Path(data_dir), "transaction_feed", [make_message(run_index, 1, 7)])
        scored_df = live.stream_model_scoring(spark, data_dir, str(tmp_path / "out"))
    assert sorted(scored_df.collect()) == [(0, 7, "scored", 1.0), (1, 7, "scored", 1.0)]


def test_f1_is_zero_at_every_threshold_without_held_out_rows(spark, empty_data):
    sweep_df = training.threshold_tuning_job(spark, empty_data).select(
        "threshold_pct", "test_rows", "f1", "is_best"
    )
    assert sorted(sweep_df.collect()) == [
        (percent, 0, 0.0, percent == 10) for percent in range(10, 91)
    ]


def test_open_purchases_are_flagged_using_latest_message(spark, tmp_path):
    transactions = [
        make_transaction(n, click_depth=n % 10, returned=int(n % 10 < 3))
        for n in range(200)
    ]
    messages = [
        *[make_message(1, 1, 501, returned=None, click_depth=1)] * 2,
        make_message(2, 2, 502, returned=None, click_depth=9),
        make_message(3, 1, 502, returned=1, click_depth=1),
        make_message(4, 1, 503, returned=None),
        make_message(5, 1, 503, returned=0),
        make_message(6, 1, 504, returned=None, device_type="Watch"),
    ]
    data_dir = write_tables(
        tmp_path / "in", shop_transactions=transactions, transaction_feed=messages
    )
    rows = decisions.return_flagging_job(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert {
        row.transaction_id: row.flagged for row in rows if row.source == "open"
    } == {501: True, 502: False, 504: None}
    assert [row.flagged == row.returned for row in rows if row.source == "test"] == [
        True
    ] * 40
    assert (
        {row.threshold_pct for row in rows}
        == {10}
        == set(read_report(tmp_path / "out/best_threshold").threshold_pct)
    )


def test_calibration_aligns_inflated_scores_with_return_rate(
    spark, medium_data, tmp_path
):
    calibrated_pdf = (
        decisions.model_calibration_job(spark, medium_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (
        calibrated_pdf.transaction_id.is_unique
        and calibrated_pdf.sort_values(
            "raw_score"
        ).calibrated_prob.is_monotonic_increasing
    )
    test_pdf = calibrated_pdf[calibrated_pdf.split == "test"]
    raw_errors = test_pdf.raw_score - test_pdf.returned
    calibrated_errors = test_pdf.calibrated_prob - test_pdf.returned
    assert (
        abs(calibrated_errors.mean()) < 0.02 < raw_errors.mean()
        and (calibrated_errors**2).mean() < (raw_errors**2).mean()
    )
    assert brute_force.roc_auc(test_pdf.calibrated_prob, test_pdf.returned) > 0.6
    assert read_report(tmp_path / "portfolio_impact").baseline_clv[0] > 0
    assert len(read_report(tmp_path / "calibration")) == 2


def test_only_predictive_feature_has_nonzero_importance(spark, tmp_path):
    transactions = [
        make_transaction(n, click_depth=n % 10, returned=int(n % 10 < 3))
        for n in range(100)
    ]
    data_dir = write_tables(tmp_path, shop_transactions=transactions)
    ranking = training.feature_importances(
        spark, data_dir, [RandomForest(16, 2), Boosting(2)]
    ).collect()
    expected_order = ["click_depth", *sorted(set(FEATURES) - {"click_depth"})]
    expected = [
        (model, feature, float(rank == 1), rank)
        for model in ("random_forest", "boosted_trees")
        for rank, feature in enumerate(expected_order, 1)
    ]
    assert_same_rows(ranking, expected)
