"""Jobs that generate synthetic data with known return behaviour, scaled to the real customer base."""

from pyspark.sql import DataFrame, SparkSession

from returnlens.functions.draws import DEFAULT_SEED
from returnlens.operators import distributions, quality, rates, synthetic
from returnlens.operators.ordering import date_order, sort_evenly
from returnlens.plans.validation import validate
from returnlens.schema import NUMERIC_FEATURES
from returnlens.sources import settings
from returnlens.sources.csv_files import write_reports
from returnlens.sources.tables import read_table
from returnlens.workspace import materialize, resolve_output_dir


def synthetic_customer_base(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a random segment and tenure for each registered customer without exposing the real values."""
    return synthetic.generate_profiles(
        read_table(spark, data_dir, "customer_profiles"), seed
    )


def synthetic_transaction_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ten labelled transactions per customer and write them as CSV, along with summary reports."""
    transactions = materialize(
        synthetic.generate_transactions(
            read_table(spark, data_dir, "customer_profiles"), seed
        )
    )
    category_counts = rates.outcome_counts(transactions, ["product_category"])
    write_reports(
        spark,
        resolve_output_dir(spark, output_dir, "synthetic"),
        {
            "transactions_csv": sort_evenly(transactions, date_order()),
            "overview": quality.overview(transactions).drop("n_transaction_ids"),
            "category_rates": rates.rates_against_targets(
                category_counts, synthetic.BASE_RETURN_RATES
            ),
            "numeric_summary": lambda: distributions.describe(
                transactions, [*NUMERIC_FEATURES, "returned"]
            ),
        },
    )
    return transactions


def validate_synthetic_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate transactions for a synthetic customer base and validate them before downstream use."""
    transactions = materialize(
        synthetic.generate_transactions(
            synthetic_customer_base(spark, data_dir, seed), seed
        )
    )
    job_dir = resolve_output_dir(spark, output_dir, "synthetic-validation")
    return validate(
        transactions,
        settings.feature_ranges(spark, data_dir),
        synthetic.BASE_RETURN_RATES,
        job_dir,
    )
