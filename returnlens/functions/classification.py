"""Confusion matrix counts and derived metrics. A returned purchase is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from returnlens.functions.common import total

DECISION_THRESHOLD = 0.5
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
COUNT_METRICS = ("accuracy", "precision", "recall", "f1", "specificity")
METRICS = (*COUNT_METRICS, "roc_auc")


def predicts_return(score_col: str) -> Column:
    """Apply the default decision threshold. A score of exactly 0.5 predicts no return."""
    return col(score_col) > DECISION_THRESHOLD


def confusion_counts(
    predicted: Column, n_positives: Column, n_negatives: Column
) -> list[Column]:
    """Build tp, fp, fn and tn aggregates from per-row counts of returned and non-returned purchases."""
    return [
        total(when(predicted, n_positives)).alias("tp"),
        total(when(predicted, n_negatives)).alias("fp"),
        total(when(~predicted, n_positives)).alias("fn"),
        total(when(~predicted, n_negatives)).alias("tn"),
    ]


def count_metrics() -> dict[str, Column]:
    """Compute the sample count ``n`` and five metrics from the tp, fp, fn and tn columns, treating 0/0 as 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    n = tp + fp + fn + tn
    return {
        "n": n,
        "accuracy": safe_divide(tp + tn, n),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "specificity": safe_divide(tn, tn + fp),
    }


def floor_percent(score_col: str) -> Column:
    """Return the largest integer ``pct`` such that ``score >= pct / 100``.

    Floating-point error can make ``floor(score * 100)`` off by one (e.g. for 0.29), so compare directly.
    """
    rounded_pct = rint(col(score_col) * 100)
    return (
        when(col(score_col) >= rounded_pct / 100, rounded_pct)
        .otherwise(rounded_pct - 1)
        .cast("int")
    )
