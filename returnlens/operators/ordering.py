"""Distributed sorting, row numbering and running totals for data too large for a single task.

A window over an entire group runs in one task. These operators instead range-partition the rows,
aggregate each partition independently, and accumulate only the subtotals across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from returnlens.session import get_shuffle_partitions
from returnlens.workspace import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"


def date_order() -> list[Column]:
    """Return the transaction table's sort order: by date with nulls last, then by ID."""
    return [asc_nulls_last("transaction_date"), asc("transaction_id")]


def sort_evenly(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally, spreading long runs of identical rows across partitions to avoid skew.

    The partition count is fixed because identical rows compress so well that Spark would coalesce the partitions.
    """
    salted = df.withColumn("_source", spark_partition_id())
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, "_source"
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_source")


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position`` as the first column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Sort the rows and prepend a 0-based index as ``output_col``, shuffling the rows only once."""
    sorted_df = materialize(
        sort_evenly(df, order_by).withColumns(
            {_SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(_SLICE).agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy(_SLICE)) - col("rows")
    offsets = partition_stats.select(
        _SLICE, (rows_before - col("first")).alias("_shift")
    )
    # Broadcast the offsets (one row per partition) to avoid reshuffling the sorted rows.
    with_offsets = sorted_df.join(broadcast(offsets), _SLICE)
    return with_offsets.select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``COLUMN_so_far`` and a total ``COLUMN_total`` within each ``by`` group.

    Group keys and values must be non-null, and ``order_by`` must be unique within each group.
    """
    return _accumulate(
        _range_partition(df, by, order_by),
        by,
        order_by,
        {name: col(name) for name in value_cols},
    )


def rank_rows(
    df: DataFrame, by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group as ``output_col``."""
    ranked = _accumulate(
        _range_partition(df, by, order_by), by, order_by, {output_col: lit(1)}
    )
    return ranked.select(*df.columns, col(f"{output_col}_so_far").alias(output_col))


def shuffle_rows(
    df: DataFrame, by: Sequence[str], key_hash: Column, key_cols: Sequence[str]
) -> DataFrame:
    """Randomly permute each ``by`` group, adding the 0-based index ``place`` and ``group_size``.

    Rows are ordered by ``key_hash``, a 64-bit hash of the unique key ``key_cols``. Its high-order bits
    already define evenly sized buckets, so no sampling or materialization is needed.
    """
    bucket_bits = (16 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumns(
        {"_bits": key_hash, _SLICE: shiftright(key_hash, 64 - bucket_bits)}
    )
    ranked = _accumulate(bucketed, by, ["_bits", *key_cols], {"_rows": lit(1)})
    return ranked.select(
        *df.columns,
        (col("_rows_so_far") - 1).alias("place"),
        col("_rows_total").alias("group_size"),
    )


def _range_partition(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition IDs consistent across reads.
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id())
    )


def _accumulate(
    partitioned: DataFrame,
    by: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    partition_key = [*by, _SLICE]
    group_window = Window.partitionBy(*by)
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals = partitioned.groupBy(*partition_key).agg(
        *[F.sum(values[name]).alias(name) for name in values]
    )
    offsets = subtotals.select(
        *partition_key,
        *[
            (F.sum(name).over(group_window.orderBy(_SLICE)) - col(name)).alias(
                f"{name}_before"
            )
            for name in values
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
    )
    return (
        partitioned.withColumns(
            {
                f"{name}_so_far": F.sum(values[name]).over(running_window)
                for name in values
            }
        )
        .join(offsets, partition_key, "left")
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"{name}_before")
                for name in values
            }
        )
        .drop(_SLICE, *[f"{name}_before" for name in values])
    )
