"""DuckDB SQL equivalents of the ingestion jobs."""

from returnlens.plans.common_sql import COLUMNS, SHOP, TEXT_FEATURES, format_each

_TYPES = [
    "BIGINT",
    "BIGINT",
    "DATE",
    *["VARCHAR"] * 4,
    "INT",
    "INT",
    "DOUBLE",
    *["INT"] * 4,
]
_TYPE_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_FIELDS = [
    (f"fields[{index}]", name, dtype)
    for index, (name, dtype) in enumerate(zip(COLUMNS, _TYPES), 1)
]
_CAST_COLUMNS = ", ".join(
    f"TRY_CAST(nullif({field}, '') AS {dtype}) AS {name}"
    for field, name, dtype in _FIELDS
)
_INVALID_VALUE_CASES = " ".join(
    f"WHEN {field} <> '' AND ({name} IS NULL OR NOT regexp_full_match({field}, '{_TYPE_PATTERNS[dtype]}')) THEN '{name}'"
    for field, name, dtype in _FIELDS
    if dtype in _TYPE_PATTERNS
)
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

PARSED_LINES = f"""(
    WITH split AS (
        SELECT *,
            bool_or(starts_with(line_text, ',transaction_id,')) OVER (PARTITION BY file_name) AS has_index,
            CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN})+') THEN [
                CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)
            ] END AS all_fields
        FROM csv_export_lines
    ),
    records AS (SELECT *, CASE WHEN has_index THEN all_fields[2:] ELSE all_fields END AS fields FROM split),
    typed AS (SELECT *, {_CAST_COLUMNS} FROM records),
    checked AS (SELECT *, CASE {_INVALID_VALUE_CASES} END AS unreadable FROM typed)
    SELECT *, CASE
        WHEN line_text = '' OR fields[1] = 'transaction_id' THEN 'skipped'
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) <> 14 THEN 'field_count'
        WHEN fields[1] = '' THEN 'missing_id'
        WHEN unreadable IS NOT NULL THEN 'bad_value'
        ELSE 'accepted' END AS fate
    FROM checked
)"""

INGEST_TRANSACTION_CSV = (
    f"SELECT line_id, {', '.join(COLUMNS)} FROM {PARSED_LINES} WHERE fate = 'accepted'"
)

CSV_REJECTED_LINES = f"""
SELECT line_id, file_name, line_no, fate AS reason,
    CASE WHEN fate = 'bad_value' THEN unreadable END AS bad_column, line_text
FROM {PARSED_LINES} WHERE fate NOT IN ('accepted', 'skipped')
"""

CSV_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT file_name, unnest({COLUMNS}) AS column_name, unnest(fields) AS field
    FROM {PARSED_LINES} WHERE fate NOT IN ('skipped', 'quoting', 'field_count')
)
SELECT file_name, column_name,
    count(*) FILTER (field = '') AS n_empty,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]+')) AS n_integer,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]+[.][0-9]+')) AS n_decimal,
    count(*) - n_empty - n_integer - n_decimal AS n_other,
    CASE WHEN n_other > 0 THEN 'string' WHEN n_decimal + n_empty > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM cells GROUP BY file_name, column_name
"""

_EMPTY_AS_NULL = format_each("nullif({0}, '') AS {0}", TEXT_FEATURES)

EXPORT_TRANSACTION_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM {SHOP}"

DATE_ORDERED_ROW_INDEX = """
SELECT row_number() OVER (ORDER BY transaction_date NULLS LAST, transaction_id) - 1 AS row_index,
    transaction_id, transaction_date
FROM shop_transactions
"""

EARLIEST_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY transaction_date NULLS LAST, transaction_id))::INT AS position, *
FROM {SHOP} QUALIFY position <= 10
"""
