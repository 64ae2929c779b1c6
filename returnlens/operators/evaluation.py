"""Evaluation metrics for return predictions.

A *scores* DataFrame has a ``score``, the label ``returned``, and the ``by`` columns that identify each
score's group. Pass raw logs through ``filter_valid_scores`` first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from returnlens.functions.classification import (
    METRICS,
    confusion_counts,
    count_metrics,
    floor_percent,
    predicts_return,
)
from returnlens.functions.common import verdict
from returnlens.functions.risk import risk_band
from returnlens.operators.distributions import outcome_distribution, returns_u_statistic
from returnlens.sources.tables import create_local_df

# Range of decision thresholds to sweep, in percent.
LOWEST_THRESHOLD = 10
HIGHEST_THRESHOLD = 90


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a non-null score and label."""
    return scores.where(isnotnull("score") & isnotnull("returned"))


def decision_metrics(scores: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute confusion counts and derived metrics at the default threshold. Supports streaming DataFrames."""
    is_return = col("returned")
    counts = confusion_counts(predicts_return("score"), is_return, 1 - is_return)
    return scores.groupBy(*by).agg(*counts).withColumns(count_metrics())


def unpivot_confusion_counts(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to one row per actual and predicted label."""
    cells = expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)")
    return metrics.select(*by, cells.alias("actual", "predicted", "n"))


def rank_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the outcome distribution of each group's scores, for ``ranking_metrics`` and ``roc_points``."""
    counts = scores.select(
        *by, col("score").alias("value"), "returned", lit(1).alias("n")
    )
    return outcome_distribution(counts, by)


def ranking_metrics(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the decision metrics and the exact ROC-AUC, which is null if either class is absent."""
    n_pairs = F.sum("returns").cast("double") * F.sum("kept")
    return (
        ranked.groupBy(*by)
        .agg(
            *confusion_counts(predicts_return("value"), col("returns"), col("kept")),
            try_divide(returns_u_statistic(), n_pairs).alias("roc_auc"),
        )
        .withColumns(count_metrics())
    )


def all_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(rank_scores(scores, by), by)


def roc_points(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve: the origin as point 0, then one point per distinct score."""
    rank = col("values_so_far")
    point_numbers = when(rank == 1, array(rank - 1, rank)).otherwise(array(rank))
    has_threshold = col("point_no") > 0
    tp = when(has_threshold, col("returns_so_far")).otherwise(0)
    fp = when(has_threshold, col("kept_so_far")).otherwise(0)
    return ranked.withColumn("point_no", explode(point_numbers)).select(
        *by,
        "point_no",
        when(has_threshold, col("value")).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "returns_total").alias("tpr"),
        try_divide(fp, "kept_total").alias("fpr"),
    )


def roc_corners(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, dropping intermediate points whose incoming and outgoing steps are equal.

    These points are collinear with their neighbours, so the curve and its area are unchanged.
    """
    step = struct("returns", "kept")
    # Emit each step twice: once for its start point and once for its end point.
    endpoints = explode(array(col("values_so_far") - 1, "values_so_far")).alias(
        "point_no"
    )
    step_counts = (
        ranked.select(*by, endpoints, step.alias("step"))
        .groupBy(*by, "point_no", "step")
        .count()
    )
    return roc_points(ranked, by).join(
        step_counts.where("count = 2"), [*by, "point_no"], "left_anti"
    )


def mark_best_model(metrics: DataFrame, tie_break: Column | str = "model") -> DataFrame:
    """Add an ``is_best`` flag for the single model with the highest F1."""
    best_model = metrics.agg(min_by("model", struct(-col("f1"), tie_break))).scalar()
    return metrics.withColumn("is_best", col("model") == best_model)


def metric_values(metrics: DataFrame) -> DataFrame:
    """Unpivot model metrics to long format, dropping null values."""
    return metrics.unpivot("model", list(METRICS), "metric", "value").where(
        isnotnull("value")
    )


def compare_to_targets(metrics: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Return the best model for each target metric and whether it meets the target."""
    targets_df = create_local_df(
        metrics.sparkSession, targets.items(), "metric string, target_value double"
    )
    best_per_metric = (
        metric_values(metrics)
        .groupBy("metric")
        .agg(
            min_by("model", struct(-col("value"), "model")).alias("best_model"),
            F.max("value").alias("best_value"),
        )
    )
    status = verdict(col("best_value") >= col("target_value"), "ACHIEVED", "NOT MET")
    return targets_df.join(best_per_metric, "metric", "left").withColumn(
        "status", status
    )


def sweep_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts and metrics at each whole-percent threshold. Scores at or above it predict a return.

    ``is_best`` marks each group's highest F1, breaking ties by lowest threshold. The scores are scanned
    once and aggregated into one bin per threshold, and the sweep runs over those bins.
    """
    is_return = col("returned")
    bins = scores.groupBy(*by, floor_percent("score").alias("reached")).agg(
        F.sum(is_return).alias("returns"), F.sum(1 - is_return).alias("kept")
    )
    if not by:
        # Add an empty bin so that an ungrouped sweep returns rows even when there are no scores.
        bins = bins.union(
            create_local_df(scores.sparkSession, [(0, 0, 0)], bins.schema)
        )
    thresholds = sequence(lit(LOWEST_THRESHOLD), lit(HIGHEST_THRESHOLD))
    f1_window = Window.partitionBy(*by).orderBy(desc("f1"), "threshold_pct")
    return (
        bins.withColumn("threshold_pct", explode(thresholds))
        .groupBy(*by, "threshold_pct")
        .agg(
            *confusion_counts(
                col("reached") >= col("threshold_pct"), col("returns"), col("kept")
            )
        )
        .withColumns(count_metrics())
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def calibration(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the mean score with the actual return rate per risk band, and overall as band ``All``."""
    banded = scores.withColumn(
        "band", explode(array(risk_band(col("score")), lit("All")))
    )
    return banded.groupBy(*by, "band").agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("returned").alias("actual_rate"),
    )
