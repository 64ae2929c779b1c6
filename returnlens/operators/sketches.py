"""Single-pass approximate aggregations for tables too large to sort. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from returnlens.functions.common import total
from returnlens.operators.distributions import (
    unpivot_features,
    fill_missing_features,
    returns_u_statistic,
)
from returnlens.sources.tables import create_local_df

# A theta sketch of 2**14 hashes is exact up to that cardinality and has a 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

QUARTILE_PERCENTS = (25, 50, 75)
AUC_QUANTILES = 2_000


def estimate_distinct_customers(
    transactions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count rows and approximate distinct customers per feature level, and overall as feature ``all``.

    The sketch retains the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    levels = (
        transactions.where(isnotnull("customer_id"))
        .withColumn("all", lit("all"))
        .unpivot("customer_id", [*features, "all"], "feature", "level")
        .where(isnotnull("level"))
    )
    # Guarantee an overall row even for empty input. Its customer_id is null, so counts are unaffected.
    placeholder = create_local_df(
        transactions.sparkSession, [("all", "all")], "feature string, level string"
    )
    sketch = theta_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)
    return (
        levels.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("feature", "level")
        .agg(
            count("customer_id").alias("n_rows"),
            theta_sketch_estimate(sketch).alias("approx_customers"),
        )
    )


def approx_quartiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate quartiles per feature. Each estimate is an observed value within the sketch's rank error."""
    probabilities = [percent / 100 for percent in QUARTILE_PERCENTS]
    quartiles = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return (
        fill_missing_features(quartiles, features)
        .select("*", posexplode(lit(list(QUARTILE_PERCENTS))).alias("index", "pct"))
        .select("feature", "pct", "n", get("estimates", "index").alias("estimate"))
    )


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and ROC-AUC to within 0.001 for each ``by`` group of labelled scores.

    Each class's score distribution is approximated by evenly spaced quantiles. The CDF error is at most
    1 / (2 * AUC_QUANTILES) + 1 / QUANTILE_ACCURACY regardless of clustering or ties, so the AUC error
    is at most twice that: 0.0007.
    """
    probabilities = expr(
        f"array({', '.join(f'{(step + 0.5) / AUC_QUANTILES}D' for step in range(AUC_QUANTILES))})"
    )
    class_quantiles = scores.groupBy(*by, "returned").agg(
        count("*").alias("n"),
        percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias("quantiles"),
    )
    is_return = col("returned")
    count_on_first_step = when(col("step") == 0, col("n"))
    quantile_counts = (
        class_quantiles.select(
            *by, "returned", "n", posexplode("quantiles").alias("step", "value")
        )
        .groupBy(*by, "value")
        .agg(
            F.sum(is_return).alias("returns"),
            F.sum(1 - is_return).alias("kept"),
            F.sum(count_on_first_step * is_return).alias("n_returned"),
            F.sum(count_on_first_step * (1 - is_return)).alias("n_kept"),
        )
    )
    # Each group has at most 2 * AUC_QUANTILES rows here, so a regular window is safe.
    descending_window = Window.partitionBy(*by).orderBy(desc("value"))
    return (
        quantile_counts.withColumn(
            "returns_so_far", F.sum("returns").over(descending_window)
        )
        .groupBy(*by)
        .agg(
            total("n_returned").alias("n_returned"),
            total("n_kept").alias("n_kept"),
            try_divide(returns_u_statistic(), F.sum("returns") * F.sum("kept")).alias(
                "approx_roc_auc"
            ),
        )
    )
