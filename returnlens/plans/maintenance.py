"""Enrichment and incremental update jobs for the transaction table and customer totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from returnlens.concurrency import map_concurrently
from returnlens.operators import customers, feed
from returnlens.operators.valuation import roll_up
from returnlens.schema import TRANSACTION_COLUMNS
from returnlens.sources.keyed_table import DELETED, KeyedTable
from returnlens.sources.tables import read_table, read_transactions
from returnlens.workspace import materialize, resolve_output_dir

_TOTALS_COLUMNS = (
    "n_transactions",
    "total_revenue_gbp",
    "avg_order_value_gbp",
    "actual_return_rate",
    "tenure_days",
    "order_frequency_12m",
)
_TOTALS_INPUT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_tenure_days",
    "order_frequency_12m",
    "order_value_gbp",
    "returned",
)


def attach_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered customers' transactions, with segment and tenure joined from their profiles."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return customers.join_profiles(read_transactions(spark, data_dir), profiles)


def derive_customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tenure and trailing 12-month order count per purchase from transaction history, not account data."""
    return customers.history_features(read_transactions(spark, data_dir))


def merge_feed_into_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new purchases, outcomes and corrections into the stored transaction table.

    The first run loads a snapshot of the shop's transactions; every run then applies the messages that are
    newer than the stored rows. ``action`` records whether a transaction was inserted, updated or kept unchanged.
    """
    job_dir = resolve_output_dir(spark, output_dir, "merge")
    snapshot = _build_initial_snapshot(read_transactions(spark, data_dir)).withColumn(
        "action", lit("kept")
    )
    table = KeyedTable(
        spark, f"{job_dir}/transactions", snapshot.schema, ["transaction_id"]
    )
    table.upsert(snapshot, batch=0)

    batch_id = table.next_batch()
    changes = feed.pending_changes(
        table, read_table(spark, data_dir, "transaction_feed"), batch_id
    )
    was_in_snapshot = col("previous.action").isin("kept", "updated")
    table.upsert(
        changes.withColumn(
            "action", when(was_in_snapshot, "updated").otherwise("inserted")
        ),
        batch_id,
    )
    return table.read().select(*TRANSACTION_COLUMNS, "action")


def refresh_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the stored customer totals by applying the feed in batches.

    The first run builds the totals from the shop's transactions. Each batch then rewrites only the
    affected customers and deletes those whose last remaining purchase was reassigned to another account.
    Purchases are stored keyed both by transaction ID and by customer, so neither lookup needs a full scan.
    """
    job_dir = resolve_output_dir(spark, output_dir, "customer-totals")
    snapshot = _build_initial_snapshot(
        read_transactions(spark, data_dir).select(*_TOTALS_INPUT_COLUMNS)
    )
    messages = read_table(spark, data_dir, "transaction_feed").select(*snapshot.columns)
    by_customer = KeyedTable(
        spark,
        f"{job_dir}/purchases_by_customer",
        snapshot.schema,
        ["customer_id", "transaction_id"],
    )
    snapshot = snapshot.withColumn("former_customer_id", lit(None).cast("bigint"))
    purchases = KeyedTable(
        spark, f"{job_dir}/purchases", snapshot.schema, ["transaction_id"]
    )
    totals = KeyedTable(
        spark,
        f"{job_dir}/customer_totals",
        roll_up(snapshot, _TOTALS_COLUMNS).schema,
        ["customer_id"],
    )
    purchases.upsert(snapshot, batch=0)
    first_batch = purchases.read_batch(0)
    initial_rows = {
        by_customer: first_batch.dropna(subset="customer_id"),
        totals: roll_up(first_batch, _TOTALS_COLUMNS),
    }
    map_concurrently(
        spark, lambda table: table.upsert(initial_rows[table], batch=0), initial_rows
    )

    _sync_derived_tables(totals, by_customer, purchases)
    for batch_id, batch_messages in enumerate(
        feed.split_into_batches(messages, n_batches), purchases.next_batch()
    ):
        changes = feed.pending_changes(purchases, batch_messages, batch_id)
        purchases.upsert(
            changes.withColumn("former_customer_id", col("previous.customer_id")),
            batch_id,
        )
        _sync_derived_tables(totals, by_customer, purchases)
    return totals.read()


def _build_initial_snapshot(transactions: DataFrame) -> DataFrame:
    null_feed_metadata = {
        "sent_at": lit(None).cast("timestamp_ntz"),
        "message_id": lit(None).cast("bigint"),
    }
    return transactions.distinct().withColumns(null_feed_metadata)


def _sync_derived_tables(
    totals: KeyedTable, by_customer: KeyedTable, purchases: KeyedTable
) -> None:
    """Sync the derived tables to the latest ``purchases`` batch, even after an interruption between writes.

    A max aggregate does not support retraction, so each affected customer's totals are fully recomputed.
    """
    for batch_id in range(totals.next_batch(), purchases.next_batch()):
        upserts = purchases.read_batch(batch_id).withColumn(DELETED, lit(False))
        former_customer_id = col("former_customer_id")
        reassigned = upserts.where(~former_customer_id.eqNullSafe(col("customer_id")))
        changes = upserts.union(
            reassigned.withColumns(
                {"customer_id": former_customer_id, DELETED: lit(True)}
            )
        )
        by_customer.upsert(changes.dropna(subset="customer_id"), batch_id)

        affected_ids = materialize(changes.select("customer_id").dropna().distinct())
        refreshed = affected_ids.join(
            roll_up(by_customer.read_keys(affected_ids, batch_id + 1), _TOTALS_COLUMNS),
            "customer_id",
            "left",
        )
        totals.upsert(refreshed.withColumn(DELETED, isnull("n_transactions")), batch_id)
