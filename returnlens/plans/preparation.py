"""Model preprocessing jobs: categorical encoding, scaling, splits, folds and class weights.

A transaction is *usable* if it has all ten features and an outcome. Duplicates are counted once.
"""

from pyspark.sql import DataFrame, SparkSession

from returnlens.functions.draws import DEFAULT_SEED
from returnlens.operators import classes, features
from returnlens.schema import FEATURES, Z_FEATURES
from returnlens.sources.csv_files import write_csv
from returnlens.sources.tables import read_table, read_transactions
from returnlens.workspace import materialize, resolve_output_dir


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an integer encoding for the levels of the four categorical features."""
    encoder = features.TextCodes.fit(read_transactions(spark, data_dir))
    encoder.save(f"{resolve_output_dir(spark, output_dir, 'codes')}/codes")
    return encoder.table


def standardized_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the ten features of usable transactions, saving the fitted preprocessor and an exclusion report."""
    job_dir = resolve_output_dir(spark, output_dir, "feature-matrix")
    transactions = read_transactions(spark, data_dir)
    preprocessor, matrix = features.standardize(transactions)
    preprocessor.save(f"{job_dir}/features")
    write_csv(features.row_usage(transactions), f"{job_dir}/row_usage")
    return matrix


def prepare_new_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each feed message using the saved encoding and scaling fitted on the shop's transactions.

    Nothing is refitted: a message with a missing feature or an unseen level is flagged instead.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'new-transactions')}/features"
    preprocessor, _ = features.standardize(read_transactions(spark, data_dir))
    preprocessor.save(path)
    messages = read_table(spark, data_dir, "transaction_feed").select(
        "message_id", "transaction_id", *FEATURES
    )
    prepared = features.FeatureSpace.load(spark, path).prepare(messages.distinct())
    return prepared.select("message_id", "transaction_id", "status", *Z_FEATURES)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out exactly 20% of the usable transactions in each class and write a train/test split report."""
    split = materialize(
        classes.hold_out(
            features.usable_outcomes(read_transactions(spark, data_dir)), seed=seed
        )
    )
    write_csv(
        classes.split_report(split),
        f"{resolve_output_dir(spark, output_dir, 'split')}/split_sizes",
    )
    return split


def split_sizes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report the size, share and return rate of the training and test sets without persisting the split."""
    outcomes = features.usable_outcomes(read_transactions(spark, data_dir))
    return classes.split_report(classes.hold_out(outcomes, seed=seed))


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign usable transactions to 5-fold and 3-fold splits, stratified by return outcome."""
    return classes.assign_stratified_folds(
        features.usable_outcomes(read_transactions(spark, data_dir)), [5, 3], seed=seed
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable transaction's class-imbalance weights for the random forest and boosting models."""
    outcomes = materialize(features.usable_outcomes(read_transactions(spark, data_dir)))
    class_sizes = classes.ClassSizes.of(outcomes)
    return outcomes.withColumns(
        {
            "balanced_weight": class_sizes.balanced_weight(),
            "positive_weight": classes.class_weight(class_sizes.kept_per_return),
        }
    )
