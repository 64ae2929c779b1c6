"""Tests that stored tables stay correct after late or duplicate messages, reruns and failures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from returnlens.plans import maintenance
from returnlens.sources import keyed_table
from returnlens.sources.keyed_table import DELETED, KeyedTable
from returnlens.sources.tables import create_local_df
from returnlens.streaming import exports, feed, scores
from tests.comparison import assert_matches_sql
from tests.tables import (
    HEADER,
    SETTINGS,
    add_file,
    edge_case_tables,
    make_csv_line,
    make_message,
    make_transaction,
    write_tables,
)


@contextmanager
def stopping_after_batch(monkeypatch, number: int):
    """Inject a failure right after the first upsert of batch `number` and assert that the job raises."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table: KeyedTable, df, batch: int) -> None:
        original_upsert(table, df, batch)
        if batch == number:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        (RuntimeError, StreamingQueryException), match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        yield


def test_keyed_table_reads_last_committed_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("key int, text string"), ["key"]
    )

    def apply_changes(batch: int, changes: dict[int, str | None]) -> None:
        rows = [(key, text, text is None) for key, text in changes.items()]
        table.upsert(
            create_local_df(spark, rows, f"key int, text string, {DELETED} boolean"),
            batch,
        )

    assert table.read().isEmpty() and table.next_batch() == 0
    for batch, changes in enumerate(
        [{1: "a", 2: "b"}, {1: None, 3: "c"}, {3: "d"}, {1: "e", 2: None}, {3: "torn"}]
    ):
        apply_changes(batch, changes)
    # Truncate the file manifest to simulate an incomplete commit.
    (tmp_path / "changes/4/._files.json.crc").unlink()
    (tmp_path / "changes/4/_files.json").write_text("[")
    apply_changes(3, {1: "replayed"})
    assert (tmp_path / "snapshots/3").exists() and table.next_batch() == 4
    assert sorted(table.read().collect()) == [(1, "e"), (3, "d")]
    assert sorted(table.read(before=3).collect()) == [(2, "b"), (3, "d")]
    apply_changes(4, {4: "f"})
    assert sorted(table.read().collect()) == [(1, "e"), (3, "d"), (4, "f")]


def test_lookups_and_snapshots_prune_files_by_key_range(
    spark, tmp_path, monkeypatch, spread_out
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 1)
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("id bigint, version int"), ["id"]
    )
    table.upsert(spark.range(8000).selectExpr("id", "0 AS version"), 0)
    initial_files = set(table.read().inputFiles())
    batch_df = create_local_df(
        spark, [(0, 1), (17, 1), (7999, 1), (2**63 - 1, 1)], table.schema
    )
    matched_df = table.read_keys(batch_df)
    assert len(initial_files) == 8 and len(matched_df.inputFiles()) == 2
    assert sorted(matched_df.collect()) == [(0, 0), (17, 0), (7999, 0)]

    table.upsert(batch_df, 1)
    assert len(initial_files & set(table.read().inputFiles())) == 6
    assert dict(table.read().collect()) == dict.fromkeys(range(8000), 0) | dict(
        batch_df.collect()
    )


def test_merge_rerun_applies_only_newer_records(spark, tmp_path, monkeypatch):
    shop_rows = [make_transaction(1), make_transaction(2), make_transaction(3)]
    messages = [make_message(1, 5, 1, returned=1), make_message(2, 5, 9)]
    data_dir = write_tables(
        tmp_path / "in", shop_transactions=shop_rows, transaction_feed=messages
    )
    job = maintenance.merge_feed_into_transactions
    output_dir = str(tmp_path / "out")
    with stopping_after_batch(monkeypatch, 1):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job, spark, data_dir, output_dir=output_dir)
    assert spark.read.parquet(f"{output_dir}/transactions/changes/2").isEmpty()
    add_file(
        Path(data_dir),
        "transaction_feed",
        [make_message(3, 4, 1, click_depth=9), make_message(4, 5, 9, returned=None)],
    )
    assert_matches_sql(job, spark, data_dir, output_dir=output_dir)


def test_customer_totals_reflect_reassigned_transaction_after_restart(
    spark, tmp_path, monkeypatch
):
    shop_rows = [
        make_transaction(1, customer_id=7),
        make_transaction(2, customer_tenure_days=900),
        make_transaction(3),
    ]
    messages = [
        make_message(1, 1, 1, customer_id=8),
        make_message(2, 1, 2, customer_id=None),
        make_message(9, 2, 4, customer_id=8),
    ]
    data_dir = write_tables(
        tmp_path / "in", shop_transactions=shop_rows, transaction_feed=messages
    )
    with stopping_after_batch(monkeypatch, 1):
        maintenance.refresh_customer_totals(
            spark, data_dir, str(tmp_path / "out"), n_batches=2
        )
    totals_df = maintenance.refresh_customer_totals(
        spark, data_dir, str(tmp_path / "out"), n_batches=1
    )
    assert sorted(totals_df.collect()) == [
        (1, 1, 50.0, 50.0, 0.0, 100, 5),
        (8, 2, 100.0, 50.0, 0.0, 100, 5),
    ]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (feed.stream_latest_transactions, "transaction_feed"),
        (feed.stream_quality_monitor, "transaction_feed"),
        (feed.stream_return_rates, "transaction_feed"),
        (scores.stream_customer_value, "marketplace_transactions"),
        (scores.stream_model_metrics, "trial_scores"),
    ],
)
def test_stream_handles_out_of_order_data_and_batch_replay(
    spark, tmp_path, monkeypatch, configure, job, source
):
    configure("spark.sql.shuffle.partitions", 2)
    rows = edge_case_tables()[source][::-1]
    data_dir = write_tables(tmp_path / "in", **SETTINGS, **{source: rows[0::3]})
    output_dir = str(tmp_path / "out")
    assert_matches_sql(job, spark, data_dir, output_dir=output_dir)
    add_file(Path(data_dir), source, rows[1::3])
    with stopping_after_batch(monkeypatch, 1):
        job(spark, data_dir, output_dir)
    add_file(Path(data_dir), source, rows[2::3])
    assert_matches_sql(job, spark, data_dir, output_dir=output_dir)


def test_correction_retracts_transaction_from_previous_category(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **SETTINGS)
    for messages in (
        [make_message(1, 1, 7, product_category="Toys", returned=1)],
        [make_message(2, 2, 7, returned=None)],
    ):
        add_file(Path(data_dir), "transaction_feed", messages)
        rates_df = feed.stream_return_rates(spark, data_dir, str(tmp_path / "out"))
    assert rates_df.collect() == [("Fashion", 1, 1, None, 0.3)]


def test_csv_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def ingest() -> list:
        return sorted(
            exports.stream_csv_folder(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            ).collect()
        )

    assert ingest() == []
    # The last line of the first file is intentionally truncated.
    (tmp_path / "in/a.csv").write_text(
        f"{HEADER}\n{make_csv_line(returned='1')}\n\n1,2"
    )
    assert ingest() == [("a.csv", 4, 2, 1, 1, 1)]
    (tmp_path / "in/b.csv").write_text(
        f",{HEADER}\n0,{make_csv_line(transaction_id='2')}\n"
    )
    os.utime(tmp_path / "in/b.csv", (1e9, 1e9))
    # Clear the commit log so Spark treats the first batch as interrupted and replays it.
    for commit_file in (tmp_path / "out/progress/commits").iterdir():
        commit_file.unlink()
    assert ingest() == [("a.csv", 4, 2, 1, 1, 1), ("b.csv", 2, 1, 0, 1, 0)]
    loaded_df = spark.read.parquet(str(tmp_path / "out/shop_transactions.parquet"))
    assert sorted(loaded_df.select("transaction_id", "batch").collect()) == [
        (1, 0),
        (2, 1),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert quarantine_df.select("file_name", "line_no").collect() == [("a.csv", 4)]
