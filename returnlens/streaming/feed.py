"""Streaming views of the order system's feed, which has late, duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, try_divide
from pyspark.sql.types import StructType

from returnlens.concurrency import map_concurrently
from returnlens.functions.common import any_null, any_of, total, verdict
from returnlens.functions.risk import target_rate
from returnlens.operators import feed, quality
from returnlens.schema import TRANSACTION_COLUMNS
from returnlens.sources import settings
from returnlens.sources.keyed_table import DELETED, KeyedTable
from returnlens.sources.tables import stream_table
from returnlens.streaming.sinks import run_batches
from returnlens.workspace import materialize, resolve_output_dir

_DAILY_COUNTS = ("n_messages", "n_redelivered", "n_incomplete", "n_out_of_range")
_DAILY_SCHEMA = ", ".join(
    ["sent_date date", *[f"{name} bigint" for name in _DAILY_COUNTS], "status string"]
)
_CATEGORY_COUNTS = ("n_transactions", "n_pending", "n_returned")
_CATEGORY_SCHEMA = "product_category string, n_transactions bigint, n_pending bigint, n_returned bigint, return_rate double"


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest message and the distinct message count for each purchase."""
    base_dir = resolve_output_dir(spark, output_dir, "latest-transactions")
    deliveries = stream_table(spark, data_dir, "transaction_feed").select(
        *TRANSACTION_COLUMNS, "message_id", "sent_at"
    )
    initial_count = lit(1).cast("bigint")
    schema = deliveries.withColumn("n_messages", initial_count).schema
    purchases = KeyedTable(
        spark, f"{base_dir}/transactions", schema, ["transaction_id"]
    )
    seen_ids = _open_seen_ids_table(spark, base_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            _deduplicate_messages(batch_df, seen_ids, batch_id)
            .where("is_new")
            .withColumn("n_messages", initial_count)
        )
        stored_df = purchases.read_keys(
            new_df.select("transaction_id").distinct(), before=batch_id
        )
        latest_df = feed.latest_messages(
            stored_df.union(new_df.select(*stored_df.columns)),
            n_messages=F.sum("n_messages"),
        )
        _upsert_all({purchases: latest_df, seen_ids: new_df}, batch_id)

    run_batches(deliveries, base_dir, process_batch)
    return purchases.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of redelivered, incomplete and out-of-range messages by sent date.

    A null ``returned`` does not make a message incomplete, because most purchases have no outcome yet.
    """
    deliveries = stream_table(spark, data_dir, "transaction_feed")
    range_violations = quality.out_of_range(
        deliveries, settings.feature_ranges(spark, data_dir)
    )
    flagged_df = deliveries.select(
        "message_id",
        col("sent_at").cast("date").alias("sent_date"),
        any_null(deliveries.drop("returned").columns).alias("is_incomplete"),
        any_of(range_violations.values()).alias("is_out_of_range"),
    )
    base_dir = resolve_output_dir(spark, output_dir, "quality-monitor")
    daily_table = KeyedTable(
        spark,
        f"{base_dir}/daily_quality",
        StructType.fromDDL(_DAILY_SCHEMA),
        ["sent_date"],
    )
    seen_ids = _open_seen_ids_table(spark, base_dir)
    is_new = col("is_new")
    n_redelivered = col("deliveries") - is_new.cast("int")
    increments = (
        is_new,
        n_redelivered,
        is_new & col("is_incomplete"),
        is_new & col("is_out_of_range"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = _deduplicate_messages(batch_df, seen_ids, batch_id)
        daily_counts = (
            daily_table.read(before=batch_id)
            .drop("status")
            .union(
                messages.select(
                    "sent_date", *[increment.cast("bigint") for increment in increments]
                )
            )
            .groupBy("sent_date")
            .agg(*[F.sum(name).alias(name) for name in _DAILY_COUNTS])
            .withColumn(
                "status",
                verdict(expr("n_redelivered + n_incomplete + n_out_of_range = 0")),
            )
        )
        _upsert_all(
            {daily_table: daily_counts, seen_ids: messages.where(is_new)}, batch_id
        )

    run_batches(flagged_df, base_dir, process_batch)
    return daily_table.read()


def stream_return_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each category's return rate, alongside its target, as outcomes and corrections arrive.

    Streaming aggregations do not support retractions, so the last counted state of each purchase is
    stored. A newer message retracts that state from its category and is then counted in its own.
    """
    base_dir = resolve_output_dir(spark, output_dir, "return-rates")
    messages = stream_table(spark, data_dir, "transaction_feed").select(
        "transaction_id", "sent_at", "message_id", "product_category", "returned"
    )
    purchases = KeyedTable(
        spark, f"{base_dir}/purchases", messages.schema, ["transaction_id"]
    )
    categories = KeyedTable(
        spark,
        f"{base_dir}/categories",
        StructType.fromDDL(_CATEGORY_SCHEMA),
        ["product_category"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(feed.pending_changes(purchases, batch_df, batch_id))
        counts = (
            _to_count_deltas(changes, +1)
            .unionByName(_to_count_deltas(changes.select("previous.*"), -1))
            .unionByName(categories.read(before=batch_id).drop("return_rate"))
            .groupBy("product_category")
            .agg(*[total(name).alias(name) for name in _CATEGORY_COUNTS])
            .withColumn(
                "return_rate",
                try_divide("n_returned", col("n_transactions") - col("n_pending")),
            )
        )
        _upsert_all(
            {
                purchases: changes,
                categories: counts.withColumn(DELETED, col("n_transactions") == 0),
            },
            batch_id,
        )

    run_batches(messages, base_dir, process_batch)
    targets = settings.category_targets(spark, data_dir)
    return (
        categories.read()
        .drop("n_returned")
        .withColumn("target_rate", target_rate(targets))
    )


def _to_count_deltas(purchases: DataFrame, sign: int) -> DataFrame:
    """Return each purchase's deltas to its category counts. A negative ``sign`` produces retractions."""
    increments = (lit(1), isnull("returned").cast("int"), col("returned"))
    deltas = [
        (increment * sign).alias(name)
        for name, increment in zip(_CATEGORY_COUNTS, increments)
    ]
    return purchases.where(isnotnull("product_category")).select(
        "product_category", *deltas
    )


def _open_seen_ids_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Open the table of processed message IDs. IDs increase with arrival, so each batch scans only a few files."""
    return KeyedTable(
        spark,
        f"{base_dir}/seen_messages",
        StructType.fromDDL("message_id bigint"),
        ["message_id"],
    )


def _deduplicate_messages(
    batch_df: DataFrame, seen_ids: KeyedTable, batch_id: int
) -> DataFrame:
    """Deduplicate a micro-batch, adding a ``deliveries`` count and an ``is_new`` flag to each message.

    Duplicates are aggregated before the shuffle, which a streaming ``dropDuplicates`` would not do.
    """
    messages = materialize(
        batch_df.groupBy(*batch_df.columns).agg(count("*").alias("deliveries"))
    )
    already_seen = seen_ids.read_keys(messages, before=batch_id).withColumn(
        "is_new", lit(False)
    )
    return messages.join(already_seen, "message_id", "left").fillna({"is_new": True})


def _upsert_all(changes: dict[KeyedTable, DataFrame], batch_id: int) -> None:
    """Upsert into the tables concurrently. All changes derive from pre-batch state, so a partial failure is safe."""
    map_concurrently(
        next(iter(changes)).spark,
        lambda table: table.upsert(changes[table], batch_id),
        changes,
    )
