"""Skew-resistant joins between a large fact table and a lookup table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from returnlens.functions.common import total
from returnlens.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20

# Salt keys that may account for this fraction of the rows; at most 1,000 keys can reach it. Milder skew is
# left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.001

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup table with a small, bounded row count per key.

    ``lookup`` is scanned an extra time to compute its size. If it is too large to broadcast, ``facts`` is
    also scanned to detect hot keys. Materialize either input if it is expensive to recompute.
    """
    return choose_join_strategy(lookup)(facts, lookup, on, how)


def choose_join_strategy(lookup: DataFrame) -> Join:
    """Choose a broadcast or salted join by size. The result is reusable for ``lookup`` or any subset of it."""
    return _broadcast_join if fits_broadcast(lookup) else _salted_join


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the measured size of a table of scalar columns against the broadcast limit. Spark only estimates sizes."""
    string_bytes = [
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, lit(8 * (len(rows.columns) + 1)))
    return rows.agg(total(row_bytes)).first()[0] <= BROADCAST_BYTES


def _broadcast_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return facts.join(broadcast(lookup), list(on), how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys across all tasks and replicates their lookup rows per salt.

    The salt is derived from the source partition ID. Unlike a row hash, it also distributes exact
    duplicates, and unlike a random salt, it is deterministic across task retries.
    """
    if facts.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            f"The join keys {list(on)} must have the same types on both sides to hash alike."
        )
    key_hash = xxhash64(*on)
    hot_keys = (
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    n_salts = when(
        key_hash.isin(hot_keys), get_shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
