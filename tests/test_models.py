from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from returnlens.models import classifiers, trees
from returnlens.models.binning import unpack_bins
from returnlens.models.learners import Boosting, RandomForest
from returnlens.models.training_data import SplitData, TrainingSet, assemble_features
from returnlens.operators.classes import assign_stratified_folds
from returnlens.plans import training as jobs
from returnlens.schema import FEATURES
from returnlens.sources.tables import read_transactions
from tests import brute_force
from tests.brute_force import Z_COLUMNS


@pytest.fixture(scope="module")
def data(spark, small_data) -> SplitData:
    return SplitData.of(read_transactions(spark, small_data))


@pytest.fixture(scope="module")
def training(data) -> TrainingSet:
    return TrainingSet.of(data.train)


def collect_sorted_by_id(df: DataFrame, column: str) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(df.select("transaction_id", column).collect())]
    )


def test_scaler_is_fitted_on_training_set_only(data):
    train = data.train.toPandas()[Z_COLUMNS]
    np.testing.assert_allclose(train.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(train.std(ddof=0), 1)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_logistic_coefficients_match_reference_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matrix = brute_force.feature_matrix(data_dir)
    actual = jobs.logistic_coefficients(spark, data_dir).toPandas()
    assert len(actual) == 44
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coefficient))
    for c, terms in actual.groupby("c"):
        expected = brute_force.logistic_regression(
            matrix[Z_COLUMNS].to_numpy(), matrix.returned.to_numpy(), c
        )
        np.testing.assert_allclose(
            terms.set_index("term").coefficient[["intercept", *FEATURES]],
            expected,
            atol=1e-4,
        )


def test_tree_predictions_match_spark_ml(spark):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 9, (10, 600), dtype=np.uint8)
    weight = rng.uniform(0.5, 2, 600)
    labels = rng.random(600) + 0.1 * bins[3] * (bins[7] > 4)
    train_pdf = pd.DataFrame(bins.T, columns=Z_COLUMNS, dtype=float).assign(
        label=labels, weight=weight
    )
    train_df = assemble_features(
        spark.createDataFrame(train_pdf.assign(transaction_id=range(600)))
    )
    spark_model = DecisionTreeRegressor(maxDepth=4, weightCol="weight").fit(train_df)
    tree = trees.grow(
        bins, weight * labels, weight, lambda _: np.arange(10)[:, None], max_depth=4
    )
    np.testing.assert_allclose(
        trees.predict(tree, bins, 4),
        collect_sorted_by_id(spark_model.transform(train_df), "prediction"),
        rtol=1e-6,
    )


def test_truncated_prediction_matches_tree_grown_with_same_limits():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 64, (10, 500), dtype=np.uint8)
    labels = rng.integers(0, 2, 500).astype(float)

    def grow_tree(*limits: int) -> np.ndarray:
        return trees.grow(
            bins,
            labels,
            np.ones(500),
            lambda n: np.tile(np.arange(10)[:, None], n),
            *limits
        )

    assert (trees.predict(grow_tree(40, 2), bins, 40) == labels).all()
    for limits in [(3, 2), (40, 25), (6, 5)]:
        assert (
            trees.predict(grow_tree(40, 2), bins, *limits)
            == trees.predict(grow_tree(*limits), bins, 40)
        ).all()


def test_forest_score_is_mean_of_trees_when_split_across_tasks(
    data, training, monkeypatch
):
    monkeypatch.setattr(classifiers, "CELLS_PER_TASK", 200)
    forest = RandomForest(n_trees=13, max_depth=7).fit(training)
    fitted_trees = [
        np.frombuffer(row.nodes, trees.NODE) for row in forest.trees.collect()
    ]
    assert len({tree.tobytes() for tree in fitted_trees}) == 13
    bins = unpack_bins(
        collect_sorted_by_id(
            data.test.withColumn("cell", forest.binning.cell()), "cell"
        )
    )
    expected = np.mean([trees.predict(tree, bins, 7) for tree in fitted_trees], axis=0)
    np.testing.assert_allclose(
        collect_sorted_by_id(forest.score(data.test), "score"), expected
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(12, 6), Boosting(6, row_share=0.8, column_share=0.8)]
)
def test_tree_models_are_independent_of_partitioning(
    data, configure, spread_out, learner
):
    def fit_trees(num_partitions: int) -> list:
        configure("spark.sql.shuffle.partitions", num_partitions)
        return sorted(
            learner.fit(
                TrainingSet.of(data.train.repartition(num_partitions))
            ).trees.collect()
        )

    assert fit_trees(1) == fit_trees(5)


def test_tree_models_downsample_to_max_fit_rows(data):
    (tree,) = (
        Boosting(1).fit(TrainingSet.of(data.train, max_fit_rows=400)).trees.collect()
    )
    assert np.frombuffer(tree.nodes, trees.NODE)["n_rows"][0] == pytest.approx(
        400, abs=60
    )


@pytest.mark.parametrize(
    "settings",
    [
        [
            Boosting(3, row_share=0.8, return_weight=2.0),
            Boosting(6, row_share=0.8, return_weight=2.0),
            Boosting(2),
        ],
        [RandomForest(11, 3), RandomForest(14, 6)],
    ],
    ids=["boosting", "forest"],
)
def test_shared_fit_fold_scores_match_standalone_fit(training, settings):
    cv_set = replace(
        training, rows=training.rows.withColumn("fold", (col("draw") < 0.3).cast("int"))
    )
    shared_scores = (
        settings[0]
        .score_folds(settings, cv_set, 2, seed=5)
        .where("setting = 0 AND fold = 1")
        .toPandas()
    )
    train_fold = replace(cv_set, rows=cv_set.rows.where("fold = 0"))
    vars(train_fold)["binning"] = cv_set.binning
    standalone_scores = (
        settings[0]
        .fit(train_fold, seed=5)
        .score(cv_set.rows.where("fold = 1"))
        .toPandas()
    )
    for label in (0, 1):
        actual, expected = (
            sorted(scores.score[scores.returned == label])
            for scores in (shared_scores, standalone_scores)
        )
        np.testing.assert_allclose(actual, expected)


def test_single_class_training_set_yields_constant_model(data):
    only_returns = TrainingSet.of(data.train.where(col("returned") == 1))
    assert (
        collect_sorted_by_id(
            RandomForest(2).fit(only_returns).score(data.test), "score"
        )
        == 1.0
    ).all()
    assert pd.Series(Boosting().fit(only_returns).importances()).eq(0).all()
