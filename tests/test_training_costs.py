"""Tests that training keeps shuffle and disk usage low regardless of parameter grid size, fold count and tree count."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col
from returnlens.models import trees
from returnlens.models.classifiers import LinearModel
from returnlens.models.learners import RandomForest
from returnlens.models.rounds import BoostingTreeGrower
from returnlens.models.training_data import SplitData, TrainingSet, assemble_features
from returnlens.operators.classes import assign_stratified_folds
from returnlens.plans.training import logistic_coefficients
from returnlens.sources.tables import read_transactions
from tests.tables import make_transaction, write_tables
from tests.traffic import random_matrix, shuffled


def test_linear_model_loads_from_spark_ml_format(spark, tmp_path):
    spark_model = LogisticRegression(labelCol="returned", maxIter=2).fit(
        assemble_features(random_matrix(spark, 50))
    )
    spark_model.write().overwrite().save(str(tmp_path))
    coefficients = LinearModel.load(spark, str(tmp_path)).coefficients()
    assert list(coefficients.values()) == pytest.approx(
        [spark_model.intercept, *spark_model.coefficients]
    )


@pytest.mark.parametrize("n_rows", [1, 300, 40_000])
def test_histogram_subtraction_grows_same_tree_as_full_scan(n_rows):
    rng = np.random.default_rng(n_rows)
    columns = np.array([0, 1, 3, 4, 5, 6, 8, 9])
    bins = rng.integers(0, 64, (10, n_rows), dtype=np.uint8)
    target = rng.normal(size=n_rows) + (bins[3] > 30)
    weight = rng.uniform(0.1, 0.5, n_rows)
    expected = trees.grow(
        bins, target, weight, lambda _: columns[:, None], 7, penalty=1.0, min_weight=1.0
    )
    tree, leaf_indices = BoostingTreeGrower(bins).grow(
        trees.pack_target_weight(target, weight), columns, 7
    )
    structure_fields = ["feature", "cut", "left", "n_rows"]
    assert tree[structure_fields].tolist() == expected[structure_fields].tolist()
    assert (tree["value"][leaf_indices] == trees.predict(expected, bins, 7)).all()


def test_boosted_tree_does_not_scan_every_row_at_every_level(monkeypatch):
    rng = np.random.default_rng(2)
    scan_sizes = []
    original_sum_by = trees.sum_by
    bins = rng.integers(0, 64, (10, 40_000), dtype=np.uint8)
    monkeypatch.setattr(
        trees,
        "sum_by",
        lambda keys, *args: scan_sizes.append(len(keys))
        or original_sum_by(keys, *args),
    )
    tree, _ = BoostingTreeGrower(bins).grow(
        trees.pack_target_weight(bins.mean(axis=0) - 31.5, np.ones(40_000)),
        np.arange(10),
        5,
    )
    assert len(tree) == 63 and sum(scan_sizes) < 0.5 * 5 * bins.size


def test_cross_validation_does_not_shuffle_rows_per_param_set_and_tree_batch(spark):
    training = TrainingSet.of(
        random_matrix(spark, 6000).withColumn("fold", col("transaction_id") % 2)
    )
    param_grid = [RandomForest(20, 2), RandomForest(30, 3)]
    with shuffled(spark) as shuffle_metrics:
        counts = (
            RandomForest.score_folds(param_grid, training, 2, seed=1)
            .groupBy("setting")
            .count()
            .collect()
        )
    assert dict(counts) == {0: 6000, 1: 6000}
    assert shuffle_metrics.rows < 6000


def test_forest_scoring_does_not_shuffle_rows_per_tree_batch(spark):
    features_df = random_matrix(spark, 5000)
    forest = RandomForest(80, 2).fit(TrainingSet.of(features_df))
    with shuffled(spark) as shuffle_metrics:
        assert forest.score(features_df).where("score BETWEEN 0 AND 1").count() == 5000
    assert shuffle_metrics.rows < 3 * 5000


def test_train_test_split_leaves_no_large_shuffle_files(spark, tmp_path):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    shop_rows = [
        make_transaction(n, order_value_gbp=n**0.5, returned=n % 2)
        for n in range(20_000)
    ]
    transactions_df = read_transactions(
        spark, write_tables(tmp_path, shop_transactions=shop_rows)
    )
    files_before = list_shuffle_files()
    data = SplitData.of(transactions_df)
    assert (data.train.count(), data.test.count()) == (16_000, 4000)
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - files_before
            if file.exists()
        )
        < 20_000
    )


def test_logistic_coefficients_shuffles_rows_only_to_deduplicate(spark, tmp_path):
    shop_rows = [
        make_transaction(n, click_depth=n % 7, returned=int(n % 7 + n % 5 > 6))
        for n in range(50_000)
    ]
    with shuffled(spark) as shuffle_metrics:
        assert (
            logistic_coefficients(
                spark, write_tables(tmp_path, shop_transactions=shop_rows)
            ).count()
            == 44
        )
    assert shuffle_metrics.rows < 2 * 50_000
