"""Process the order system's change feed. Each message is a full transaction snapshot; the latest takes precedence."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from returnlens.sources.keyed_table import KeyedTable
from returnlens.workspace import materialize


def latest_messages(messages: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest message per transaction by ``sent_at``, then ``message_id``, plus any named aggregates."""
    payload_cols = messages.drop(
        "transaction_id", "sent_at", "message_id", *aggregates
    ).columns
    latest = F.max(struct("sent_at", "message_id", *payload_cols)).alias("latest")
    grouped = messages.groupBy("transaction_id").agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select("transaction_id", "latest.*", *aggregates)


def pending_changes(table: KeyedTable, messages: DataFrame, batch_id: int) -> DataFrame:
    """Return each transaction's latest message if it is newer than the row stored before ``batch_id``.

    The ``previous`` struct holds the row being replaced and is null for inserts. Stored rows that did not
    come from the feed are treated as older than any message. Duplicate and stale messages are ignored.
    """
    incoming = materialize(latest_messages(messages))
    existing = table.read_keys(incoming, before=batch_id).select(
        "transaction_id", struct("*").alias("previous")
    )
    is_newer = struct("sent_at", "message_id") > struct(
        "previous.sent_at", "previous.message_id"
    )
    return incoming.join(existing, "transaction_id", "left").where(
        isnull("previous.sent_at") | is_newer
    )


def split_into_batches(messages: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into up to ``n_batches`` contiguous message ID ranges. IDs increase in arrival order."""
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        return []
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)}
    )
    return [
        messages.where(col("message_id").between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]
