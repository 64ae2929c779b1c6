"""Helpers for building small input tables. All data, including the malformed CSV lines, is synthetic."""

import random
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from returnlens.schema import TABLE_SCHEMAS, TRANSACTION_COLUMNS

NAN = float("nan")
HEADER = ",".join(TRANSACTION_COLUMNS)

SETTINGS = {
    "feature_ranges": [
        ("click_depth", 1.0, 10.0),
        ("order_value_gbp", 10.0, 1000.0),
        ("customer_id", 0.0, 1e12),
        ("message_id", 5.0, 1e12),
        ("device_type", 0.0, 1.0),
        ("CLICK_DEPTH", 2.0, 3.0),
    ],
    "category_targets": [("Fashion", 0.3), ("", 0.6), ("Unsold", 0.1)],
    "metric_targets": [
        ("f1", 0.4),
        ("roc_auc", 0.99),
        ("specificity", 1.0),
        ("lift", 2.0),
    ],
    "scorecard_weights": [
        ("intercept", -0.2),
        ("product_category", 0.7),
        ("click_depth", -1.5),
        ("basket", 9.0),
    ],
    "value_scenarios": [
        ("standard", 0.3, 1.0, 0.1, 1.0, 0.5, 0.2),
        ("everyone", 0.4, 2.5, 0.0, 0.5, 0.0, 1.0),
    ],
}

_EDGE_CASE_VALUES = {
    "customer_id": [1000, 1000, 1000, 1000, None, -5, 2**62, *range(1, 9)],
    "transaction_date": [
        None,
        date(2024, 2, 29),
        date(2025, 2, 27),
        date(2025, 2, 28),
        date(1969, 12, 31),
    ],
    "product_category": [
        None,
        "",
        "all",
        "Fashion",
        "Fashion ",
        "Ｆashion",
        "🎁",
        "Décor",
        'a,"b"\\',
        "a\nb\r\nc\r",
    ],
    "payment_method": [
        None,
        "Cash_on_Delivery",
        "Credit_Card",
        "cash_on_delivery",
        " ",
        "null",
        '""',
    ],
    "device_type": [None, "Mobile", "Mobile", "Tablet\xa0", "x" * 5000, "\t#"],
    "customer_segment": [None, "First_Time", "Repeat", "Wholesale", "Staff"],
    "customer_tenure_days": [None, 1, 1, 90, 2**31 - 1, -(2**31)],
    "order_frequency_12m": [None, 0, 1, 12, 49],
    "order_value_gbp": [
        None,
        NAN,
        0.0,
        -0.0,
        -24.5,
        10.0,
        0.1,
        99.99,
        1000.0,
        12345678.9,
        0.00001,
    ],
    "click_depth": [None, 0, 1, 3, 4, 10, 11],
    "time_on_page_seconds": [None, -1, 59, 60, 300, 1200],
    "product_page_visits": [None, 7, 7, 7, 7],
    "returned": [None, 0, 0, 0, 1, 1],
}


def make_transaction(transaction_id: int, **overrides: object) -> dict:
    """Build a default, non-returned transaction with the given field overrides."""
    defaults = (
        1,
        date(2025, 1, 1),
        "Fashion",
        "PayPal",
        "Desktop",
        "Repeat",
        100,
        5,
        50.0,
        5,
        100,
        3,
        0,
    )
    return dict(zip(TRANSACTION_COLUMNS, (transaction_id, *defaults))) | overrides


def make_message(
    message_id: int, day: int, transaction_id: int, **overrides: object
) -> dict:
    return {
        "message_id": message_id,
        "sent_at": datetime(2026, 1, day),
        **make_transaction(transaction_id, **overrides),
    }


def make_csv_line(**overrides: str) -> str:
    """Build the CSV export line for a default transaction with the given raw field overrides."""
    return ",".join(map(str, (make_transaction(1) | overrides).values()))


def make_export_lines(**lines_by_file: list[str]) -> list[tuple]:
    lines = [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def add_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Append one Parquet file to a table. Each row is a dict or a tuple in schema column order."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        table_dir / f"{part_number}.parquet",
    )


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def read_report(report_dir: Path | str) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(part_file)
            for part_file in sorted(Path(report_dir).glob("*.csv"))
        ],
        ignore_index=True,
    )


def edge_case_tables() -> dict[str, list]:
    """Build tables with many nulls, NaNs, ties, duplicates, extreme values and special characters."""
    choice = random.Random(7).choice

    def make_edge_case_transaction(transaction_id: int) -> dict:
        return {"transaction_id": transaction_id} | {
            name: choice(values) for name, values in _EDGE_CASE_VALUES.items()
        }

    def add_duplicates(rows: list) -> list:
        return rows + rows[::9] + rows[:1] * (len(rows) // 2)

    timestamps = [
        datetime(2026, 1, 31, 23, 59, 59, 999999),
        datetime(2026, 2, 1),
        datetime(2026, 3, 29, 1, 30),
    ]
    scores = [
        None,
        NAN,
        0.0,
        0.07,
        0.1,
        0.25,
        0.29,
        0.5,
        0.57,
        0.5700000000000001,
        0.58,
        0.8999999999999999,
        0.9,
        1.0,
    ]
    marketplace_rows = [
        make_edge_case_transaction(n) | {"return_prob": choice(scores)}
        for n in range(80)
    ]
    marketplace_rows += [
        make_transaction(100 + n, customer_id=20, return_prob=0.5) for n in range(7)
    ]
    marketplace_rows += [
        make_transaction(110 + n, customer_id=21, return_prob=p)
        for n, p in enumerate([0.1, 0.35, 0.3])
    ]
    marketplace_rows += [
        make_transaction(
            120,
            customer_id=22,
            return_prob=NAN,
            order_value_gbp=None,
            customer_segment=None,
        )
    ]
    trial_rows = [
        (
            choice(range(125)),
            choice("aB🎁Ｆ"),
            choice(timestamps),
            choice(scores),
            choice([None, 0, 1]),
        )
        for _ in range(300)
    ]
    trial_rows += [
        (1, "kept only", timestamps[0], 0.2, 0),
        (2, "unscored", timestamps[0], None, 1),
    ]
    raw_fields = [
        "",
        '""',
        "-0",
        "007",
        "+1",
        " 1",
        "1.",
        "1.5",
        "1e3",
        '"12"',
        "٣",
        "2147483648",
        '"a""b,c"',
        'a"b',
    ]
    lines = [
        make_csv_line(**{name: field})
        for name in TRANSACTION_COLUMNS
        for field in raw_fields
    ]
    return {
        **SETTINGS,
        "shop_transactions": add_duplicates(
            [make_edge_case_transaction(n) for n in [-(2**63), *range(300), 2**63 - 1]]
        ),
        "customer_profiles": [
            (1000, "Repeat", 90),
            (1, None, 1),
            (2, "Staff", None),
            (99, "Wholesale", 400),
        ],
        "transaction_feed": add_duplicates(
            [
                {"message_id": n, "sent_at": choice(timestamps)}
                | make_edge_case_transaction(choice(range(270, 330)))
                for n in range(200)
            ]
        ),
        "marketplace_transactions": add_duplicates(marketplace_rows),
        "trial_scores": add_duplicates(trial_rows),
        "csv_export_lines": make_export_lines(
            plain=[
                HEADER,
                *lines,
                "",
                HEADER,
                " ",
                ",",
                make_csv_line() + ",",
                '"' + make_csv_line(),
            ],
            indexed=[
                *[f"{index},{line}" for index, line in enumerate(lines)],
                "",
                f",{HEADER}",
                "5",
                make_csv_line(),
            ],
            bare=[HEADER],
        ),
    }
