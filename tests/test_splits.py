import pytest
from pyspark.sql.functions import col

from returnlens.operators import classes
from returnlens.plans import preparation
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import read_report


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_stratified_split_holds_out_20_percent_of_each_class(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    split_pdf = preparation.stratified_split(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(split_pdf.transaction_id) == list(
        brute_force.feature_matrix(data_dir).index
    )
    for _, class_pdf in split_pdf.groupby("returned"):
        assert (class_pdf.split == "test").sum() == round(len(class_pdf) / 5)
    expected_sizes = [
        (name, len(subset), len(subset) / len(split_pdf), subset.returned.mean())
        for name, subset in split_pdf.groupby("split")
    ]
    assert_same_rows(
        read_report(tmp_path / "split_sizes").itertuples(index=False), expected_sizes
    )
    assert_same_rows(preparation.split_sizes(spark, data_dir).collect(), expected_sizes)


def test_folds_are_balanced_and_uncorrelated_with_ids(spark, small_data):
    folds = (
        preparation.stratified_folds(spark, small_data)
        .toPandas()
        .sort_values("transaction_id")
    )
    for n_folds in (5, 3):
        fold = folds[f"fold_of_{n_folds}"]
        for _, class_folds in fold.groupby(folds.returned):
            sizes = class_folds.value_counts()
            assert (
                sorted(sizes.index) == list(range(n_folds))
                and sizes.max() - sizes.min() <= 1
            )
        assert (
            abs(fold.corr(folds.transaction_id)) < 0.08 and abs(fold.autocorr()) < 0.08
        )


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_holdout_rows(seed: int, num_partitions: int) -> set:
        ids_df = spark.range(0, 200, numPartitions=num_partitions).toDF(
            "transaction_id"
        )
        labelled_df = ids_df.withColumn(
            "returned", (col("transaction_id") < 50).cast("int")
        )
        return set(
            classes.hold_out(labelled_df, seed=seed).where("split = 'test'").collect()
        )

    assert get_holdout_rows(42, 1) == get_holdout_rows(42, 7) != get_holdout_rows(43, 7)
