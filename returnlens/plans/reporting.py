"""End-to-end pipeline from raw CSV exports to validation and exploration reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, min_by, struct

from returnlens.concurrency import map_concurrently
from returnlens.operators import quality, rates
from returnlens.plans.exploration import explore
from returnlens.plans.ingestion import load_csv_folder
from returnlens.plans.validation import validate
from returnlens.sources import settings
from returnlens.sources.tables import read_transactions
from returnlens.workspace import materialize, resolve_output_dir


def report_on_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    settings_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load raw CSV exports, validate and explore the resulting table, and return one row of summary metrics.

    Rejected lines go to ``quarantine``, and the reports to ``validate`` and ``explore``. Failed checks do
    not stop the run. Ranges and targets come from the tables in ``settings_dir`` if given, or from the defaults.
    """
    job_dir = resolve_output_dir(spark, output_dir, "csv-reports")
    ranges = (
        settings.feature_ranges(spark, settings_dir)
        if settings_dir
        else settings.STANDARD_RANGES
    )
    targets = (
        settings.category_targets(spark, settings_dir)
        if settings_dir
        else settings.STANDARD_TARGETS
    )
    load_csv_folder(spark, csv_dir, job_dir, multiline)
    transactions = read_transactions(spark, job_dir)
    steps = (
        lambda: validate(transactions, ranges, targets, f"{job_dir}/validate"),
        lambda: explore(transactions, f"{job_dir}/explore"),
        lambda: _build_summary_metrics(transactions, ranges),
    )
    return map_concurrently(spark, lambda step: step(), steps)[-1]


def _build_summary_metrics(
    transactions: DataFrame, ranges: quality.Ranges
) -> DataFrame:
    quality_aggs = quality.tallies(transactions, ranges)
    counts = materialize(
        rates.outcome_counts(transactions, ["product_category"], quality_aggs)
    )
    categories_with_outcomes = counts.where(
        isnotnull("product_category") & (col("n") > 0)
    )
    rate_desc_key = struct(-col("n_returned") / col("n"), "product_category")
    metrics = {
        "null_cells": quality.missing_values(transactions, counts).agg(
            F.sum("n_missing")
        ),
        "surplus_rows": quality.surplus_total(
            quality.repeated_ids(transactions)
        ).select("n_surplus"),
        "features_out_of_range": quality.range_checks(transactions, ranges, counts).agg(
            count_if(col("status") == "FAIL")
        ),
        "return_rate": counts.agg(rates.pooled_rate()),
        "top_category": categories_with_outcomes.agg(
            min_by("product_category", rate_desc_key)
        ),
    }
    overview = quality.overview(transactions).select("n_rows", "n_customers")
    return overview.withColumns(
        {name: metric.scalar() for name, metric in metrics.items()}
    )
