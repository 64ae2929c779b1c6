"""Streaming ingestion of CSV exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.concurrency import map_concurrently
from returnlens.operators import csv_records
from returnlens.sources.files import list_names
from returnlens.sources.tables import TRANSACTIONS_FOLDER, create_local_df, stream_table
from returnlens.sources.text_lines import number_lines, stream_text_blocks
from returnlens.streaming.sinks import run_batches
from returnlens.workspace import resolve_output_dir

_LEDGER_COUNTS = ("n_lines", "n_skipped", "n_rejected", "n_accepted", "n_returned")
_LEDGER_SCHEMA = ", ".join(
    ["file_name string", *[f"{name} bigint" for name in _LEDGER_COUNTS]]
)

# Maps each output table to the transform that derives its rows from the parsed lines.
_TABLES = {
    TRANSACTIONS_FOLDER: csv_records.accepted_records,
    "quarantine": csv_records.rejected_lines,
    "ledger": csv_records.load_ledger,
}


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new exports from the ``csv_export_lines`` table and return the per-file ledger.

    The header determines how every line of a file is parsed, so each export must arrive in full
    between two calls, and the whole backlog is processed as a single micro-batch.
    """
    lines = stream_table(spark, data_dir, "csv_export_lines", split_backlog=False)
    return _ingest_stream(
        lines,
        resolve_output_dir(spark, output_dir, "live-ingest"),
        lambda batch_df: batch_df,
    )


def stream_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new raw CSV export in ``csv_dir`` exactly once and return the per-file ledger."""
    blocks = stream_text_blocks(spark, csv_dir)
    base_dir = resolve_output_dir(spark, output_dir, "live-ingest")
    return _ingest_stream(
        blocks,
        base_dir,
        lambda batch_df: csv_records.assemble_records(number_lines(batch_df)),
    )


def _ingest_stream(
    stream: DataFrame, base_dir: str, to_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write each micro-batch to its own partition of the output tables. A replay overwrites that partition."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = csv_records.parse_and_materialize(to_lines(batch_df))

        def write_partition(table: str) -> None:
            _TABLES[table](parsed).write.mode("overwrite").parquet(
                f"{base_dir}/{table}/batch={batch_id}"
            )

        map_concurrently(spark, write_partition, _TABLES)

    run_batches(stream, base_dir, process_batch)
    if not list_names(spark, f"{base_dir}/ledger"):
        return create_local_df(spark, [], _LEDGER_SCHEMA)
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{base_dir}/ledger")
    return ledger.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in _LEDGER_COUNTS]
    )
