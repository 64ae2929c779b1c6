"""Read the manually maintained settings tables into Python values that jobs use as literals in expressions."""

from pyspark.sql import Row, SparkSession

from returnlens.sources.tables import read_table

MAX_SETTINGS_ROWS = 10_000

# The shop's default valid ranges and target return rates, for datasets without settings tables.
STANDARD_RANGES = {
    "click_depth": (1, 10),
    "time_on_page_seconds": (5, 300),
    "product_page_visits": (1, 20),
    "order_value_gbp": (10, 1000),
}
STANDARD_TARGETS = {"Fashion": 0.30, "Electronics": 0.15, "Home_Garden": 0.20}


def read_settings(spark: SparkSession, data_dir: str, name: str) -> list[Row]:
    """Collect a settings table. Raise instead of truncating if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = read_table(spark, data_dir, name).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"The settings table {name} has more than {MAX_SETTINGS_ROWS} rows."
        )
    return rows


def feature_ranges(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum allowed values by column name."""
    return {
        feature: (lo, hi)
        for feature, lo, hi in read_settings(spark, data_dir, "feature_ranges")
    }


def category_targets(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Return the target return rate by product category."""
    return dict(read_settings(spark, data_dir, "category_targets"))


def metric_targets(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Return the minimum acceptable value by model metric."""
    return dict(read_settings(spark, data_dir, "metric_targets"))


def scorecard_weights(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Return the manually configured weights by feature name, including the ``intercept``."""
    return dict(read_settings(spark, data_dir, "scorecard_weights"))
