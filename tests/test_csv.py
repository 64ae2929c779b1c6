import csv
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from returnlens.functions.csv_fields import plain_decimal
from returnlens.operators.csv_records import assemble_records, parse_lines
from returnlens.plans import ingestion_sql, reporting
from returnlens.schema import TABLE_SCHEMAS, TRANSACTION_SCHEMA
from returnlens.sources.csv_files import read_csv
from returnlens.sources.tables import create_local_df, read_transactions
from returnlens.sources.text_lines import number_lines, read_text_blocks
from tests.comparison import assert_same_rows, run_sql
from tests.tables import HEADER, make_csv_line, make_export_lines, read_report

# Synthetic lines, most deliberately malformed, with their expected status, reason and bad column.
PARSE_CASES = [
    (make_csv_line(), "accepted", None, None),
    (
        make_csv_line(
            transaction_id='"9223372036854775807"', click_depth="-007", returned='""'
        ),
        "accepted",
        None,
        None,
    ),
    (
        make_csv_line(device_type='"' + 'say ""hi"", ' * 50_000 + '"'),
        "accepted",
        None,
        None,
    ),
    ("", "skipped", None, None),
    ('"transaction_id",anything', "skipped", None, None),
    (make_csv_line(device_type='"open'), "rejected", "quoting", None),
    (make_csv_line(device_type='"closed"late'), "rejected", "quoting", None),
    (make_csv_line(device_type='27"', transaction_id=""), "rejected", "quoting", None),
    (make_csv_line(transaction_id="") + ",", "rejected", "field_count", None),
    (
        make_csv_line(transaction_id='""', click_depth="x"),
        "rejected",
        "missing_id",
        None,
    ),
    (
        make_csv_line(transaction_id="9223372036854775808"),
        "rejected",
        "bad_value",
        "transaction_id",
    ),
    (
        make_csv_line(transaction_date="2025-02-29", returned="x"),
        "rejected",
        "bad_value",
        "transaction_date",
    ),
    (
        make_csv_line(transaction_date="2025-2-28"),
        "rejected",
        "bad_value",
        "transaction_date",
    ),
    (
        make_csv_line(transaction_date="0000-01-01"),
        "rejected",
        "bad_value",
        "transaction_date",
    ),
    (make_csv_line(order_value_gbp="NaN"), "rejected", "bad_value", "order_value_gbp"),
    (
        make_csv_line(order_value_gbp="9" * 400),
        "rejected",
        "bad_value",
        "order_value_gbp",
    ),
    (make_csv_line(returned="1 "), "rejected", "bad_value", "returned"),
]


def read_csv_records(csv_dir: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file in the directory, ordered by file name."""
    records_per_file = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


def test_parse_lines_reports_first_applicable_rejection_reason(spark):
    lines_df = create_local_df(
        spark,
        make_export_lines(export=[line for line, *_ in PARSE_CASES]),
        TABLE_SCHEMAS["csv_export_lines"],
    )
    parsed_rows = parse_lines(lines_df).orderBy("line_no").collect()
    assert [(row.status, row.reason, row.bad_column) for row in parsed_rows] == [
        case[1:] for case in PARSE_CASES
    ]
    assert (
        parsed_rows[1].transaction_id,
        parsed_rows[1].click_depth,
        parsed_rows[1].returned,
    ) == (2**63 - 1, -7, None)
    assert parsed_rows[2].device_type == 'say "hi", ' * 50_000


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 500)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    (tmp_path / "short.csv").write_text("only\n")
    blocks_df = read_text_blocks(spark, str(tmp_path))
    assert blocks_df.rdd.getNumPartitions() > 5
    numbered_rows = assemble_records(number_lines(blocks_df)).drop("line_id").collect()
    assert sorted(numbered_rows) == [
        *[("long.csv", *line) for line in enumerate(lines, 1)],
        ("short.csv", 1, "only"),
    ]


def test_doubles_round_trip_without_scientific_notation(spark):
    values = [
        0.0,
        -24.5,
        1e7,
        12345678.9,
        -1.2345e25,
        5e-4,
        -1.25e-9,
        5e-324,
        1.7976931348623157e308,
    ]
    values_df = create_local_df(spark, [[value] for value in values], "value double")
    texts = [text for (text,) in values_df.select(plain_decimal("value")).collect()]
    assert list(map(float, texts)) == values and set("".join(texts)) <= set(
        "-.0123456789"
    )


def test_csv_ingestion_quarantines_malformed_lines_and_writes_reports(
    spark, medium_data, tmp_path
):
    (tmp_path / "in").mkdir()
    lines_pdf = pd.read_parquet(f"{medium_data}/csv_export_lines.parquet").sort_values(
        "line_no"
    )
    for file_name, texts in lines_pdf.groupby("file_name").line_text:
        (tmp_path / "in" / file_name).write_text("\n".join(texts))
    summary = reporting.report_on_csv_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).first()

    expected = [
        row[1:]
        for row in run_sql(ingestion_sql.INGEST_TRANSACTION_CSV, medium_data).fetchall()
    ]
    assert_same_rows(
        read_transactions(spark, str(tmp_path / "out")).collect(), expected
    )
    expected_rejected = [
        row[1:]
        for row in run_sql(ingestion_sql.CSV_REJECTED_LINES, medium_data).fetchall()
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("line_id").collect(),
        expected_rejected,
    )
    assert (summary.n_rows, summary.null_cells) == (
        len(expected),
        sum(row.count(None) for row in expected),
    )
    assert [
        len(read_report(tmp_path / "out" / name))
        for name in ("validate/summary", "explore/insights")
    ] == [6, 5]


# Synthetic CSV files, deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\n{make_csv_line(click_depth='many')}\n",
        f"{HEADER.replace('click_depth', 'depth')}\n{make_csv_line()}\n",
    ],
    ids=["bad record", "wrong header"],
)
def test_read_csv_raises_on_malformed_input(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD|header does not conform"):
        read_csv(spark, str(tmp_path), TRANSACTION_SCHEMA).collect()
