"""Streaming sinks that process all available data and apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from returnlens.sources.keyed_table import KeyedTable


def run_batches(
    stream: DataFrame, base_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows until all available data is processed.

    After a restart, the last micro-batch may be replayed with the same batch ID.
    """
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base_dir}/progress")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame, base_dir: str, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into ``table_name`` and return the table's contents."""
    table = KeyedTable(
        stream.sparkSession, f"{base_dir}/{table_name}", stream.schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # This batch is already written, but Spark only updates its state store if the rows are computed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    run_batches(stream, base_dir, upsert_batch)
    return table.read()
