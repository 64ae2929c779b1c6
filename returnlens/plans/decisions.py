"""Jobs that apply a saved model to flag open transactions and value customers using calibrated probabilities."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, lit

from returnlens.functions.draws import DEFAULT_SEED
from returnlens.models.calibration import Calibration
from returnlens.models.learners import Boosting
from returnlens.models.return_model import ReturnModel
from returnlens.models.training_data import MAX_FIT_ROWS, SplitData, TrainingSet
from returnlens.operators import classes, features, feed
from returnlens.operators.oversampling import Oversampler
from returnlens.operators.valuation import STANDARD_ASSUMPTIONS, Assumptions
from returnlens.plans.training import (
    DEFAULT_BOOSTING,
    held_out_transactions,
    threshold_tuning_job,
)
from returnlens.plans.valuation import value_customers
from returnlens.sources.csv_files import write_csv
from returnlens.sources.tables import read_table, read_transactions, materialize_table
from returnlens.workspace import materialize, resolve_output_dir


def return_flagging_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a saved model's threshold and flag likely returns among the feed's unlabelled transactions.

    The ``flags`` table contains the latest version of each of these (``source`` = open) and the holdout rows
    used for tuning (``source`` = test). Transactions that cannot be scored have no flag.
    """
    job_dir = resolve_output_dir(spark, output_dir, "flagging")
    threshold_tuning_job(spark, data_dir, job_dir, seed=seed, model_dir=model_dir)
    model = ReturnModel.load(spark, model_dir or f"{job_dir}/model")

    holdout = held_out_transactions(
        read_transactions(spark, data_dir), seed
    ).withColumn("source", lit("test"))
    latest = feed.latest_messages(read_table(spark, data_dir, "transaction_feed"))
    unlabelled = latest.where(isnull("returned")).withColumn("source", lit("open"))
    flags = model.flag(holdout.union(unlabelled.select(*holdout.columns)))
    columns = (
        "source",
        "transaction_id",
        "returned",
        "pred_return_prob",
        "threshold_pct",
        "flagged",
    )
    return materialize_table(flags.select(*columns), f"{job_dir}/flags")


def model_calibration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Boosting = DEFAULT_BOOSTING,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train a class-balanced model, calibrate its inflated scores, and use them to estimate customer value.

    The calibration is fitted on the original training rows and saved with the ``model``. Returns every
    usable transaction with its ``split``, ``raw_score`` and ``calibrated_prob``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "calibration")
    transactions = read_transactions(spark, data_dir)
    data = SplitData.of(transactions, seed)
    oversampler = Oversampler(data.train, seed)
    weighted_learner = replace(learner, return_weight=oversampler.sizes.kept_per_return)
    classifier = weighted_learner.fit(
        TrainingSet.of(oversampler.balanced(), max_fit_rows), seed
    )
    ReturnModel(
        data.space, classifier, Calibration.fit(classifier.score(data.train))
    ).save(spark, f"{job_dir}/model")

    model = ReturnModel.load(spark, f"{job_dir}/model")
    value_customers(transactions, model, job_dir, assumptions)
    scored = model.score(transactions.where(features.is_usable())).withColumnRenamed(
        "pred_return_prob", "raw_score"
    )
    raw_scores = materialize(
        scored.select(
            "transaction_id", "customer_id", "returned", "raw_score"
        ).distinct()
    )
    calibrated_prob = model.calibration.of(col("raw_score")).alias("calibrated_prob")
    columns = (
        "transaction_id",
        "customer_id",
        "returned",
        "split",
        "raw_score",
        calibrated_prob,
    )
    df = materialize_table(
        classes.hold_out(raw_scores, seed=seed).select(*columns), f"{job_dir}/scores"
    )
    means = [
        avg(name).alias(f"mean_{name}") for name in ("raw_score", "calibrated_prob")
    ]
    write_csv(
        df.groupBy("split").agg(*means, avg("returned").alias("actual_return_rate")),
        f"{job_dir}/calibration",
    )
    return df
