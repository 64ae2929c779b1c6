"""Line deduplication by per-host frequency: lines on too many of a host's pages are treated as boilerplate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from returnlens.llm.expressions import WHITE_SPACE, null_safe_key, let, text_or_empty
from returnlens.llm.tables import checkpoint, lookup_join, scratch, unique_column_name


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    A line is removed from all of a host's pages if it appears on more than ``max_ratio`` of them and on at
    least ``min_pages``. Lines are trimmed and compared by 64-bit hash; blank lines are always kept.
    Each line counts once per page. Pages with identical lines, such as duplicate rows, count as one page,
    so a heavily duplicated article is left for document-level deduplication instead of being emptied.

    No rows are dropped. Rows with a null host are grouped as one host. Null text stays null, has zero lines
    and is treated as an empty page. Long texts are never truncated.
    """
    join_key, boilerplate_col, kept_lines_col = (
        unique_column_name(docs, base_name) for base_name in ("host", "banned", "left")
    )
    boilerplate_df = _boilerplate_by_host(docs, host_col, max_ratio, min_pages).toDF(
        join_key, boilerplate_col
    )

    def filter_lines(lines: Column) -> Column:
        matched_hashes = array_intersect(
            transform(lines, _line_hash),
            coalesce(boilerplate_col, array().cast("array<long>")),
        )
        return let(
            matched_hashes,
            lambda hashes: F.filter(
                lines, lambda line: ~array_contains(hashes, _line_hash(line))
            ),
        )

    all_lines = split("text", "\n")
    return (
        lookup_join(
            docs.withColumn(join_key, null_safe_key(host_col)),
            boilerplate_df,
            join_key,
            spread_by="text",
            how="left",
        )
        .withColumn(kept_lines_col, let(all_lines, filter_lines))
        .withColumn("n_lines", zeroifnull(array_size(all_lines)).cast("long"))
        .withColumn(
            "n_dropped_lines", col("n_lines") - zeroifnull(array_size(kept_lines_col))
        )
        .withColumn("text", array_join(kept_lines_col, "\n"))
        .drop(join_key, boilerplate_col, kept_lines_col)
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _boilerplate_by_host(
    docs: DataFrame, host_col: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per host with the hashes of its boilerplate lines.

    Only hashes are shuffled, and map-side aggregation handles skewed hosts and lines. Regardless of page
    count, a host's list length is bounded by its mean number of lines per page divided by ``max_ratio``.
    """
    hashes = array_distinct(transform(split(text_or_empty(), "\n"), _line_hash))
    non_blank_hashes = array_remove(hashes, _line_hash(lit("")))
    with scratch(docs.sparkSession, "pages") as materialize:
        pages_df = materialize(
            docs.select(
                null_safe_key(host_col).alias("host"), non_blank_hashes.alias("lines")
            ).distinct()
        )
        page_counts_df = materialize(
            pages_df.groupBy("host").agg(count("*").alias("host_pages"))
        )
        repeated_lines_df = materialize(
            pages_df.select("host", explode("lines").alias("line"))
            .groupBy("host", "line")
            .agg(count("*").alias("pages"))
            .where(col("pages") >= min_pages)
        )
        ratio = col("pages") / col("host_pages")
        frequent_lines_df = lookup_join(
            repeated_lines_df, page_counts_df, "host", spread_by="line"
        ).where(ratio > max_ratio)
        return checkpoint(
            materialize(frequent_lines_df)
            .groupBy("host")
            .agg(collect_list("line").alias("lines")),
            "boilerplate",
        )
