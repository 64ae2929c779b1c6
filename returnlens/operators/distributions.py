"""Exact statistics of numeric columns: moments, quantiles, histograms, box plots and rank tests.

Spark's exact ``percentile`` collects all of a group's values in one task. These operators work on a
*distribution* instead: one row per distinct ``value`` of a group with its count ``n`` and the running totals
``n_so_far`` and ``n_total``. Equal values are aggregated before the shuffle, and no task holds a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from returnlens.functions.common import total, verdict
from returnlens.functions.statistics import two_sided_p_value, varies
from returnlens.operators.ordering import running_totals
from returnlens.sources.tables import create_local_df

HISTOGRAM_BINS = 50
SIGNIFICANCE_LEVEL = 0.05

# Box plot fences lie this many IQRs beyond the quartiles. The tolerance prevents false outliers from rounding error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``(feature, value)`` rows, dropping null values."""
    doubles = df.select(
        *id_cols, *[col(feature).cast("double") for feature in features]
    )
    return doubles.unpivot(list(id_cols), list(features), "feature", "value").where(
        isnotnull("value")
    )


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each feature value within each ``by`` group."""
    return (
        unpivot_features(df, features, by)
        .groupBy("feature", *by, "value")
        .agg(count("*").alias("n"))
    )


def fill_missing_features(
    stats: DataFrame, features: Sequence[str], zeros: Sequence[str] = ("n",)
) -> DataFrame:
    """Add a row for each feature missing from ``stats``, with 0 in the ``zeros`` columns and null elsewhere."""
    all_features = create_local_df(
        stats.sparkSession, [[feature] for feature in features], "feature string"
    )
    return all_features.join(stats, "feature", "left").fillna(0, list(zeros))


def _cumulative_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    aggregated = (
        counts.dropna(subset=list(by)).groupBy(*by, "value").agg(F.sum("n").alias("n"))
    )
    return running_totals(
        aggregated.withColumn("mass", col("value") * col("n")),
        by,
        ["value"],
        ["n", "mass"],
    )


def _quantile(q: float) -> Column:
    """Build an aggregate for quantile ``q`` of a distribution, linearly interpolated at position q(n - 1)."""
    position = (col("n_total") - 1) * q

    def value_at(index: Column) -> Column:
        return F.min(when(col("n_so_far") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def summarize(counts: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """Compute n, mean, std, min, p25, p50, p75, max and skew per group from value counts.

    ``std`` is the sample standard deviation and needs at least two values; ``skew`` is bias-corrected and needs three.
    """
    n = F.sum("n")
    mean = col("mass_total") / col("n_total")

    def central_moment(power: int) -> Column:
        moment = F.sum(F.pow(col("value") - mean, power) * col("n")) / n
        return when(varies("value"), moment).otherwise(0.0)

    population_skew = coalesce(
        try_divide(central_moment(3), F.pow(central_moment(2), 1.5)), lit(0.0)
    )
    return (
        _cumulative_distribution(counts, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(central_moment(2) * n, n - 1)).alias("std"),
            F.min("value").alias("min"),
            _quantile(0.25).alias("p25"),
            _quantile(0.5).alias("p50"),
            _quantile(0.75).alias("p75"),
            F.max("value").alias("max"),
            when(n > 2, population_skew * sqrt(n * (n - 1.0)) / (n - 2)).alias("skew"),
        )
    )


def profile(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count, mean, median, standard deviation and skew from value counts."""
    stats = fill_missing_features(summarize(counts), features)
    return stats.select(
        "feature", "n", "mean", col("p50").alias("median"), "std", "skew"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, quartiles and max of the numeric ``columns``."""
    stats = fill_missing_features(summarize(value_counts(df, columns)), columns)
    column_name = col("feature").alias("column_name")
    return stats.select(
        column_name, "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def stats_by_outcome(counts: DataFrame) -> DataFrame:
    """Compute summary statistics per feature and non-null outcome from value counts by ``returned``."""
    return summarize(counts, ["feature", "returned"]).select(
        "feature",
        "returned",
        F.upper("feature").alias("heading"),
        "n",
        "mean",
        col("p50").alias("median"),
        "std",
    )


def box_stats(counts: DataFrame) -> DataFrame:
    """Compute box plot statistics per feature and non-null outcome from value counts by ``returned``."""
    by = ["feature", "returned"]
    quartiles = (
        _cumulative_distribution(counts, by)
        .groupBy(*by)
        .agg(
            _quantile(0.25).alias("q1"),
            _quantile(0.5).alias("median"),
            _quantile(0.75).alias("q3"),
        )
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    # Safe to broadcast: the quartiles have only two rows per feature.
    grouped = counts.join(broadcast(quartiles), by).groupBy(*by, "q1", "median", "q3")
    return grouped.agg(
        F.sum("n").alias("n"),
        least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
        greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
        total(when(~is_inlier, col("n"))).alias("n_outliers"),
    ).select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def histograms(counts: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width histograms over each feature's range from value counts, including empty bins.

    The last bin includes its upper edge. A constant feature gets a range of width 1 around its value.
    """
    padding = when(varies("value"), 0.0).otherwise(0.5)
    bounds = counts.groupBy("feature").agg(
        (F.min("value") - padding).alias("lo"), (F.max("value") + padding).alias("hi")
    )
    lo, width = col("lo"), col("hi") - col("lo")
    assigned_bin = least(
        floor(try_divide((col("value") - lo) * n_bins, width)), lit(n_bins - 1)
    )
    # The broadcast and the maps stay small: one row per feature, and one map entry per bin.
    bin_counts = (
        counts.join(broadcast(bounds), "feature")
        .groupBy("feature", "lo", "hi", assigned_bin.cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy("feature", "lo", "hi")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("n_by_bin"))
    )
    bin_no = col("bin")
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(n_bins - 1)))
    ).select(
        "feature",
        "bin",
        (lo + bin_no * width / n_bins).alias("bin_start"),
        (lo + (bin_no + 1) * width / n_bins).alias("bin_end"),
        zeroifnull(try_element_at("n_by_bin", bin_no)).alias("n"),
    )


def outcome_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot value counts by ``returned`` into one row per value with ``kept`` and ``returns`` counts.

    Adds running totals, in descending value order, of both counts and of the number of distinct ``values``.
    """
    per_value = (
        counts.where(isnotnull("returned"))
        .groupBy(*by, "value")
        .agg(
            F.sum(col("n") * (1 - col("returned"))).alias("kept"),
            F.sum(col("n") * col("returned")).alias("returns"),
            lit(1).alias("values"),
        )
    )
    return running_totals(per_value, by, [desc("value")], ["kept", "returns", "values"])


def returns_u_statistic() -> Column:
    """Build the U statistic aggregate for an outcome distribution: the number of (returned, kept) pairs where
    the returned purchase has the higher value, with ties counting as half. The pairs are never materialized.
    """
    return F.sum(col("kept") * (col("returns_so_far") - col("returns") / 2))


def mann_whitney(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney U test for each feature from value counts by ``returned``.

    ``u`` is the statistic for the kept purchases. The p-value uses the normal approximation with
    tie and continuity correction, regardless of sample size.
    """
    ties = (col("kept") + col("returns")).cast("double")
    sums = (
        outcome_distribution(counts, ["feature"])
        .groupBy("feature")
        .agg(
            F.sum("kept").alias("n0"),
            F.sum("returns").alias("n1"),
            returns_u_statistic().alias("won_by_returns"),
            F.sum(ties * ties * ties - ties).alias("tie_term"),
            varies("value").alias("varies"),
        )
    )
    n_pairs = col("n0").cast("double") * col("n1")
    n = (col("n0") + col("n1")).cast("double")
    u = n_pairs - col("won_by_returns")
    variance = n_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    z = when(col("varies"), try_divide(F.abs(u - n_pairs / 2) - 0.5, sqrt(variance)))
    significance_label = verdict(
        col("p_value") < SIGNIFICANCE_LEVEL, "Significant", "Not significant"
    )
    results = (
        sums.select("feature", "n0", "n1", u.alias("u"), z.alias("z"))
        .withColumn("p_value", two_sided_p_value(col("z")))
        .withColumn("verdict", when(isnotnull("p_value"), significance_label))
    )
    return fill_missing_features(results, features, zeros=["n0", "n1", "u"])
