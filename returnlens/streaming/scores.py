"""Streaming purchase scoring and incremental aggregates derived from the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnlens.functions.classification import CONFUSION_COUNTS, COUNT_METRICS
from returnlens.functions.common import year_month
from returnlens.models.return_model import ReturnModel
from returnlens.operators import evaluation, valuation
from returnlens.operators.valuation import STANDARD_ASSUMPTIONS, Assumptions
from returnlens.schema import FEATURES
from returnlens.sources.keyed_table import KeyedTable
from returnlens.sources.tables import read_transactions, stream_table
from returnlens.streaming.sinks import upsert_stream, run_batches
from returnlens.workspace import resolve_output_dir

_SCORES_SCHEMA = (
    "message_id bigint, transaction_id bigint, status string, pred_return_prob double"
)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each feed message with a saved model, flagging messages that cannot be scored.

    If ``model_dir`` is omitted, the first run trains a model on the shop's transactions and later runs
    reuse it. Results are upserted by ``message_id``, so redeliveries do not create duplicate rows.
    """
    base_dir = resolve_output_dir(spark, output_dir, "live-scoring")
    if model_dir is None:
        model_dir = f"{base_dir}/model"
        if not ReturnModel.is_saved(spark, model_dir):
            ReturnModel.fit(read_transactions(spark, data_dir)).save(spark, model_dir)
    model = ReturnModel.load(spark, model_dir)
    scores = KeyedTable(
        spark, f"{base_dir}/scores", StructType.fromDDL(_SCORES_SCHEMA), ["message_id"]
    )
    messages = stream_table(spark, data_dir, "transaction_feed").select(
        "message_id", "transaction_id", *FEATURES
    )
    run_batches(
        messages,
        base_dir,
        lambda batch_df, batch_id: scores.upsert(
            model.score(batch_df.distinct()), batch_id
        ),
    )
    return scores.read()


def stream_customer_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Maintain each marketplace customer's lifetime value and risk segment as purchases arrive."""
    purchases = stream_table(spark, data_dir, "marketplace_transactions")
    rollup = valuation.roll_up(purchases, ["n_transactions", *valuation.VALUE_INPUTS])
    customers = valuation.with_value(rollup, assumptions).select(
        "customer_id",
        "n_transactions",
        "mean_pred_return_prob",
        "expected_return_cost",
        "clv_predicted_gbp",
        "risk_segment",
    )
    return upsert_stream(
        customers,
        resolve_output_dir(spark, output_dir, "live-value"),
        "customers",
        ["customer_id"],
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each trial model's confusion counts and metrics by scoring month to monitor drift."""
    scores = evaluation.filter_valid_scores(
        stream_table(spark, data_dir, "trial_scores")
    )
    key_columns = ["model", "month"]
    metrics = evaluation.decision_metrics(
        scores.withColumn("month", year_month("scored_at")), key_columns
    )
    monthly_metrics = metrics.select(
        *key_columns, "n", *CONFUSION_COUNTS, *COUNT_METRICS
    )
    return upsert_stream(
        monthly_metrics,
        resolve_output_dir(spark, output_dir, "live-metrics"),
        "monthly_metrics",
        key_columns,
    )
