"""Jobs that score each transaction's return probability using rules, a scorecard or a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from returnlens.functions.classification import predicts_return
from returnlens.functions.risk import rule_propensity, scorecard_probability
from returnlens.models.return_model import ReturnModel
from returnlens.operators import features
from returnlens.sources import settings
from returnlens.sources.csv_files import write_csv
from returnlens.sources.tables import read_transactions
from returnlens.workspace import materialize, resolve_output_dir


def load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str | None
) -> ReturnModel:
    """Load the model from ``model_dir``. If it is None, first train a model and save it under ``output_dir``."""
    if model_dir is None:
        model_dir = f"{output_dir}/model"
        ReturnModel.fit(read_transactions(spark, data_dir)).save(spark, model_dir)
    return ReturnModel.load(spark, model_dir)


def rule_return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction's return propensity using fixed business rules, as a baseline that needs no model."""
    propensity = rule_propensity(settings.category_targets(spark, data_dir))
    return read_transactions(spark, data_dir).select(
        "transaction_id", "customer_id", propensity.alias("propensity")
    )


def linear_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable transactions with a logistic model whose weights are read from a table."""
    _, matrix = features.standardize(read_transactions(spark, data_dir))
    probability = scorecard_probability(settings.scorecard_weights(spark, data_dir))
    scored = matrix.select("transaction_id", probability.alias("pred_return_prob"))
    return scored.withColumn(
        "prediction", predicts_return("pred_return_prob").cast("int")
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score transactions with a saved model. Rows with missing features are left unscored."""
    job_dir = resolve_output_dir(spark, output_dir, "scoring")
    scored = load_or_train_model(spark, data_dir, job_dir, model_dir).score(
        read_transactions(spark, data_dir)
    )
    is_scored = (col("status") == "scored").alias("scored")
    scores = materialize(
        scored.select(
            "transaction_id", "customer_id", "returned", is_scored, "pred_return_prob"
        )
    )
    report = scores.agg(
        count("*").alias("n_rows"),
        count("pred_return_prob").alias("n_scored"),
        avg("pred_return_prob").alias("mean_pred_return_prob"),
        avg("returned").alias("actual_return_rate"),
    )
    write_csv(report, f"{job_dir}/predicted_vs_actual")
    return scores
