"""Jobs that evaluate the scoring services in the trial log against observed outcomes.

Rows with a missing score or label are excluded. Duplicates are retained and counted.
"""

from pyspark.sql import DataFrame, SparkSession

from returnlens.functions.classification import CONFUSION_COUNTS, COUNT_METRICS, METRICS
from returnlens.operators import evaluation, sketches
from returnlens.operators.joins import lookup_join
from returnlens.sources import settings
from returnlens.sources.csv_files import write_csv
from returnlens.sources.tables import read_table
from returnlens.workspace import materialize, resolve_output_dir

_BY_MODEL = ["model"]
_SWEEP_COLUMNS = ("model", "threshold_pct", *CONFUSION_COUNTS, *COUNT_METRICS)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, including zero-count cells."""
    return evaluation.unpivot_confusion_counts(
        evaluation.decision_metrics(_read_scores(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute six metrics per model, including exact ROC-AUC, flag the best model by F1, and also write a CSV."""
    metrics = materialize(
        evaluation.all_metrics(_read_scores(spark, data_dir), _BY_MODEL).select(
            "model", "n", *METRICS
        )
    )
    comparison = evaluation.mark_best_model(metrics)
    write_csv(
        comparison,
        f"{resolve_output_dir(spark, output_dir, 'comparison')}/model_comparison",
    )
    return comparison


def model_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics in long format, one row per model and metric, for comparison charts."""
    return evaluation.metric_values(
        evaluation.all_metrics(_read_scores(spark, data_dir), _BY_MODEL)
    )


def metrics_vs_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the best model for each metric meets that metric's target."""
    metrics = evaluation.all_metrics(_read_scores(spark, data_dir), _BY_MODEL)
    return evaluation.compare_to_targets(
        metrics, settings.metric_targets(spark, data_dir)
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, with one point per distinct score."""
    return evaluation.roc_points(
        evaluation.rank_scores(_read_scores(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def roc_curve_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve simplified for plotting, reducing straight segments to their endpoints."""
    return evaluation.roc_corners(
        evaluation.rank_scores(_read_scores(spark, data_dir), _BY_MODEL), _BY_MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and metrics at thresholds from 10% to 90%."""
    return evaluation.sweep_thresholds(_read_scores(spark, data_dir), _BY_MODEL).select(
        *_SWEEP_COLUMNS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest threshold that maximizes F1 for each model, with its confusion counts and metrics."""
    return (
        evaluation.sweep_thresholds(_read_scores(spark, data_dir), _BY_MODEL)
        .where("is_best")
        .select(*_SWEEP_COLUMNS)
    )


def predicted_vs_actual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's calibration: mean score versus actual return rate, overall and per risk band."""
    return evaluation.calibration(_read_scores(spark, data_dir), _BY_MODEL)


def model_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per model and customer segment, using segments from marketplace transactions."""
    transactions = read_table(spark, data_dir, "marketplace_transactions")
    segments = materialize(
        transactions.select("transaction_id", "customer_segment").dropna().distinct()
    )
    scores = lookup_join(_read_scores(spark, data_dir), segments, ["transaction_id"])
    by = ["model", "customer_segment"]
    return evaluation.all_metrics(scores, by).select(*by, "n", *METRICS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.001 in a single pass, without ranking the scores."""
    return sketches.roc_auc(_read_scores(spark, data_dir), _BY_MODEL)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "trial_scores"))
