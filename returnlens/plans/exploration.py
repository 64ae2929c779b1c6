"""Exploratory analysis of the factors associated with returns. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from returnlens.concurrency import map_concurrently
from returnlens.operators import (
    correlation,
    distributions,
    findings,
    quality,
    rates,
    sketches,
)
from returnlens.operators.ordering import date_order, top_rows
from returnlens.plans.ingestion import PREVIEW_ROWS
from returnlens.schema import NUMERIC_FEATURES, PROFILED_FEATURES, TEXT_FEATURES
from returnlens.sources.csv_files import write_reports
from returnlens.sources.tables import create_local_df, read_transactions
from returnlens.workspace import materialize, resolve_output_dir

CORRELATED_COLUMNS = (*PROFILED_FEATURES, "returned")


def explore(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write the source table for each exploration chart to ``output_dir`` and return the five key insights.

    The chart tables are all derived from three materialized aggregates of the transactions.
    """
    spark = transactions.sparkSession
    aggregates = (
        rates.outcome_counts(transactions),
        _value_counts_by_outcome(transactions),
        correlation.correlation_matrix(transactions, CORRELATED_COLUMNS),
    )
    outcome_counts, value_counts, correlations = map_concurrently(
        spark, materialize, aggregates
    )
    key_insights = findings.key_insights(outcome_counts, correlations)
    local_insights = create_local_df(
        spark, sorted(key_insights.collect()), key_insights.schema
    )

    def build_histograms() -> DataFrame:
        averages = distributions.profile(value_counts, PROFILED_FEATURES).select(
            "feature", "mean", "median"
        )
        return distributions.histograms(value_counts).join(averages, "feature")

    write_reports(
        spark,
        output_dir,
        {
            "histograms": build_histograms,
            "box_stats": lambda: distributions.box_stats(value_counts),
            "stats_by_outcome": lambda: distributions.stats_by_outcome(value_counts),
            "rank_tests": lambda: distributions.mann_whitney(
                value_counts, PROFILED_FEATURES
            ),
            "rates_by_level": lambda: rates.rates_by_level(outcome_counts),
            "overview": quality.overview(transactions).drop("n_transaction_ids"),
            "column_types": create_local_df(
                spark, transactions.dtypes, "column_name string, data_type string"
            ),
            "first_rows": top_rows(transactions, date_order(), PREVIEW_ROWS),
            "class_balance": rates.class_balance(outcome_counts),
            "category_segment_rates": rates.category_segment_rates(outcome_counts),
            "correlation_matrix": correlations,
            "insights": local_insights,
        },
    )
    return local_insights


def exploratory_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return the five key insights."""
    return explore(
        read_transactions(spark, data_dir),
        resolve_output_dir(spark, output_dir, "exploration"),
    )


def return_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of each categorical feature by return rate, alongside the overall rate."""
    return rates.rates_by_level(
        rates.outcome_counts(read_transactions(spark, data_dir))
    )


def category_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot return rates with product categories as rows and customer segments as columns."""
    counts = rates.outcome_counts(
        read_transactions(spark, data_dir), ["product_category", "customer_segment"]
    )
    return rates.category_segment_rates(counts)


def return_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate and lift by category, payment, device and segment, including all subtotals."""
    return rates.rate_cube(rates.outcome_counts(read_transactions(spark, data_dir)))


def numeric_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, standard deviation and skewness of the five profiled features."""
    counts = distributions.value_counts(
        read_transactions(spark, data_dir), PROFILED_FEATURES
    )
    return distributions.profile(counts, PROFILED_FEATURES)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each non-ID numeric column."""
    return distributions.describe(
        read_transactions(spark, data_dir), [*NUMERIC_FEATURES, "returned"]
    )


def feature_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profiled feature's mean, median and standard deviation by return outcome."""
    return distributions.stats_by_outcome(
        _value_counts_by_outcome(read_transactions(spark, data_dir))
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each profiled feature, including outliers."""
    return distributions.histograms(
        distributions.value_counts(
            read_transactions(spark, data_dir), PROFILED_FEATURES
        )
    )


def box_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profiled feature's quartiles, whiskers and outlier counts by return outcome."""
    return distributions.box_stats(
        materialize(_value_counts_by_outcome(read_transactions(spark, data_dir)))
    )


def mann_whitney_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on each profiled feature, comparing returned and non-returned purchases."""
    return distributions.mann_whitney(
        _value_counts_by_outcome(read_transactions(spark, data_dir)), PROFILED_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the profiled features and the return outcome."""
    return correlation.correlation_matrix(
        read_transactions(spark, data_dir), CORRELATED_COLUMNS
    )


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the profiled features by their correlation with the return outcome."""
    return correlation.outcome_correlations(
        read_transactions(spark, data_dir), PROFILED_FEATURES
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of purchasing customers, overall and per level of each categorical feature."""
    return sketches.estimate_distinct_customers(
        read_transactions(spark, data_dir), TEXT_FEATURES
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the profiled features' quartiles without a sort, within a relative rank error of 1e-4."""
    return sketches.approx_quartiles(
        read_transactions(spark, data_dir), PROFILED_FEATURES
    )


def _value_counts_by_outcome(transactions: DataFrame) -> DataFrame:
    return distributions.value_counts(transactions, PROFILED_FEATURES, ["returned"])
