import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from returnlens.llm.tables import lookup_join
from returnlens.sources.tables import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs


def hosts(spark):
    return create_local_df(
        spark,
        [(str(n), n) for n in range(90)] + [("hot", -1)],
        "host string, host_pages int",
    )


def pages(spark, page_col):
    """Build a skewed DataFrame where half the rows share one host and some hosts are null or unmatched."""
    host_col = when(col("id") % 2 == 0, "hot").when(
        col("id") % 101 > 0, (col("id") % 101).cast("string")
    )
    return spark.range(0, 6000, 1, 24).select(
        host_col.alias("host"), page_col.alias("page"), lit("own").alias("part_0")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    pages_df = pages(spark, col("id"))
    joined_df = lookup_join(pages_df, hosts(spark), "host", "page", how)
    expected_df = pages_df.join(hosts(spark), "host", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())
    assert_no_python_udfs(joined_df)


@pytest.mark.parametrize("page", ["id", "0"], ids=["distinct rows", "repeated rows"])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, configure, page):
    configure("spark.sql.shuffle.partitions", 12)
    joined_df = lookup_join(
        pages(spark, expr(page)), hosts(spark), "host", "page", "left"
    )
    partition_sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_empty_input_returns_no_rows(spark, as_if_large):
    assert lookup_join(
        pages(spark, col("id")).limit(0), hosts(spark), "host", "page"
    ).isEmpty()
