"""Helpers for reading corpus tables, checkpointing intermediate results and choosing join strategies by size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from returnlens.functions.common import total
from returnlens.session import get_shuffle_partitions
from returnlens.sources.tables import create_local_df
from returnlens.workspace import make_unique_path

BROADCAST_BYTES = 16 * 2**20

# Salt buckets for hot keys are sized so that this many fill an average shuffle partition.
_PARTS_PER_PARTITION = 4

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[..., DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint(rows: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Materialize ``rows`` to shared storage so they are computed once and survive executor loss.

    Checkpointing the small side of a join also lets Spark split skewed partitions on the other side,
    which it cannot do when an aggregate feeds the join directly.
    """
    return _write(rows, make_unique_path(rows.sparkSession, label), rows_per_file)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``checkpoint`` that writes to a new temporary directory, deleted on exit."""
    scratch_dir = make_unique_path(spark, label)
    counter = count()
    try:
        yield lambda rows, rows_per_file=0: _write(
            rows, f"{scratch_dir}/{next(counter)}", rows_per_file
        )
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def numbered(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows as a ``row`` struct with a unique surrogate key ``number``, independent of existing ids."""
    return checkpoint(
        rows.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        ),
        "numbered",
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a materialized table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return broadcast(rows) if _is_small(rows) else rows.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with unique keys, using a broadcast if it is small or ``salted_join`` if not."""
    if _is_small(lookup):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``rows`` and replicating their ``lookup`` rows.

    Keys are counted first, so they should be cheap to read. A key is hot if it needs more than one salt
    bucket, which bounds the hot keys and replicas by a multiple of the shuffle partition count. The salt
    is derived from the ``spread_by`` column and the input partition id, so it is stable across task retries.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(col(key).cast(rows.schema[key].dataType))
    hash_col, n_salts_col, salt_col = (
        unique_column_name(rows, prefix) for prefix in ("hot_key", "parts", "part")
    )
    rows_per_salt = 1 + rows.count() // (
        _PARTS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    salt_counts = rows.groupBy(key_hash).agg(
        ceil(F.count("*") / rows_per_salt).alias(n_salts_col)
    )
    hot_keys = broadcast(
        create_local_df(
            spark,
            salt_counts.where(col(n_salts_col) > 1).collect(),
            f"{hash_col} long, {n_salts_col} long",
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn(hash_col, key_hash)
            .join(hot_keys, hash_col, "left")
            .withColumn(salt_col, salt)
            .drop(hash_col, n_salts_col)
        )

    salted_rows = add_salt(
        rows, zeroifnull(pmod(xxhash64(spark_partition_id(), spread_by), n_salts_col))
    )
    replicated_lookup = add_salt(
        lookup, explode(sequence(lit(0), zeroifnull(col(n_salts_col) - 1)))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def _write(rows: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    spark = rows.sparkSession
    # Shuffle files are not needed after the write, but Spark would otherwise retain them until garbage collection.
    cleanup_was_disabled = spark.conf.get(_FREE_SHUFFLE_FILES) == "false"
    spark.conf.set(_FREE_SHUFFLE_FILES, True)
    try:
        rows.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(
            path
        )
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_FREE_SHUFFLE_FILES, False)
    return spark.read.schema(rows.schema).parquet(path)


def _is_small(rows: DataFrame) -> bool:
    return (
        rows.agg(total(_estimate_bytes(struct("*"), rows.schema))).collect()[0][0]
        <= BROADCAST_BYTES
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return zeroifnull(octet_length(value)).cast("long") + 16
    if isinstance(kind, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        return zeroifnull(element_bytes) + 24
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    return lit(8)
