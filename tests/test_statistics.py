"""Tests for statistics with no SQL equivalent: the Mann-Whitney U test and sketch-based estimates."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from returnlens.functions.draws import RowRandom
from returnlens.functions.statistics import two_sided_p_value
from returnlens.operators import distributions, sketches
from returnlens.operators.evaluation import all_metrics
from returnlens.plans import evaluation, exploration
from returnlens.plans.common_sql import LEVELS, SHOP
from returnlens.plans.evaluation_sql import MODEL_COMPARISON
from returnlens.schema import PROFILED_FEATURES
from returnlens.sources.tables import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql


def mann_whitney(transactions: pd.DataFrame, feature: str) -> tuple:
    kept_values, returned_values = (
        transactions[transactions.returned == label][feature].dropna()
        for label in (0, 1)
    )
    n0 = len(kept_values)
    n1 = len(returned_values)
    u = brute_force.mann_whitney_u(kept_values, returned_values)
    tie_counts = np.unique(np.append(kept_values, returned_values), return_counts=True)[
        1
    ]
    if not n0 or not n1 or len(tie_counts) == 1:
        return feature, n0, n1, u, None, None, None
    n = n0 + n1
    z = (abs(u - n0 * n1 / 2) - 0.5) / math.sqrt(
        n0 * n1 / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    p = min(1.0, math.erfc(z / math.sqrt(2)))
    return feature, n0, n1, u, z, p, "Significant" if p < 0.05 else "Not significant"


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_mann_whitney_matches_brute_force(spark, request, spread_out, data):
    data_dir = request.getfixturevalue(data)
    transactions = brute_force.sql_to_pandas(f"SELECT * FROM {SHOP}", data_dir)
    expected = [mann_whitney(transactions, feature) for feature in PROFILED_FEATURES]
    assert_same_rows(
        exploration.mann_whitney_by_feature(spark, data_dir).collect(), expected
    )


def test_p_values_are_accurate_for_extreme_z_scores(spark):
    z_values = [-0.3, 0.0, 0.01, 1.96, 8.0, 36.0, 38.0, None]
    actual = (
        create_local_df(spark, [[z] for z in z_values], "z double")
        .select(two_sided_p_value(col("z")))
        .collect()
    )
    expected = [1.0, 1.0, *[math.erfc(z / math.sqrt(2)) for z in z_values[2:6]], 0.0]
    assert [row[0] for row in actual[:-1]] == pytest.approx(expected, rel=1e-11, abs=0)
    assert actual[-1] == (None,)


def test_stddev_and_skewness_of_small_and_constant_samples(spark):
    samples = {
        "five": [1, 2, 2, 7, 11],
        "two": [1, 3],
        "one": [4],
        "equal": [0.1] * 7,
        "none": [],
    }
    counts = [
        (name, float(value), 1) for name, values in samples.items() for value in values
    ]
    profile_df = distributions.profile(
        create_local_df(spark, counts, "feature string, value double, n bigint"),
        samples,
    )
    expected = [
        ("five", 5, 4.6, 2.0, math.sqrt(18.3), 1.0334081612),
        ("two", 2, 2.0, 2.0, math.sqrt(2), None),
        ("one", 1, 4.0, 4.0, None, None),
        ("equal", 7, 0.1, 0.1, 0.0, 0.0),
        ("none", 0, None, None, None, None),
    ]
    assert_same_rows(profile_df.collect(), expected)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_approx_distinct_customers_is_exact_at_low_cardinality(spark, request, data):
    data_dir = request.getfixturevalue(data)
    count_exprs = "count(customer_id), count(DISTINCT customer_id)"
    expected_sql = f"""
        SELECT feature, level, {count_exprs} FROM {LEVELS} WHERE customer_id IS NOT NULL GROUP BY 1, 2
        UNION ALL SELECT 'all', 'all', {count_exprs} FROM shop_transactions
    """
    actual = exploration.approx_distinct_customers(spark, data_dir).collect()
    assert_same_rows(actual, run_sql(expected_sql, data_dir).fetchall())


def test_approx_distinct_customers_ignores_duplicates_at_high_cardinality(spark):
    distinct_df = spark.range(0, 100_000, numPartitions=1).toDF("customer_id")
    estimate, estimate_with_duplicates = (
        sketches.estimate_distinct_customers(df, []).first().approx_customers
        for df in (distinct_df, distinct_df.union(distinct_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(100_000, rel=0.03)


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_data):
    transactions = pd.read_parquet(f"{medium_data}/shop_transactions.parquet")
    estimates = exploration.approx_feature_quartiles(spark, medium_data).collect()
    assert len(estimates) == 15
    for feature, pct, n, estimate in estimates:
        values = transactions[feature].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_auc_is_accurate_for_small_samples_with_ties(spark, awkward_data):
    exact = dict(
        run_sql(
            f"SELECT model, roc_auc FROM ({MODEL_COMPARISON})", awkward_data
        ).fetchall()
    )
    estimates = (
        evaluation.approx_roc_auc(spark, awkward_data)
        .select("model", "approx_roc_auc")
        .collect()
    )
    assert dict(estimates) == pytest.approx(exact, abs=0.001)


def test_approx_auc_is_accurate_for_narrow_score_range(spark):
    rng = RowRandom(1, "id")
    scores_df = spark.range(0, 60_000, numPartitions=4).select(
        lit("narrow").alias("model"),
        (0.3 + 1e-9 * rng.uniform("risk")).alias("score"),
        (rng.uniform("outcome") < rng.uniform("risk") ** 2)
        .cast("int")
        .alias("returned"),
    )
    exact = all_metrics(scores_df, ["model"]).first()
    estimate = sketches.roc_auc(scores_df, ["model"]).first()
    assert estimate.approx_roc_auc == pytest.approx(exact.roc_auc, abs=0.001)
    assert (estimate.n_returned, estimate.n_kept) == (
        exact.tp + exact.fn,
        exact.fp + exact.tn,
    )
