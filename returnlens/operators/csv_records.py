"""Parse raw lines of CSV exports into typed transactions, rejected lines and load counts.

Input lines have the columns ``line_id``, ``file_name``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from returnlens.functions.csv_fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    ends_inside_quotes,
    parse_field,
    split_fields,
)
from returnlens.operators.joins import lookup_join
from returnlens.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from returnlens.workspace import materialize

# Header prefix of a file whose first column is an unnamed row index.
INDEXED_HEADER_START = ",transaction_id,"

# A quote left open for more lines than this is treated as malformed, and its line is quarantined.
MAX_RECORD_LINES = 1000


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer does not inline it into every filter on it."""
    return explode(array(expr))


def assemble_records(lines: DataFrame, multiline: bool = True) -> DataFrame:
    """Convert physical lines to one row per CSV record, stripping any trailing carriage return.

    With ``multiline``, quoted fields may contain line breaks. Lines are merged, keeping the first line number, only
    if they form a well-formed record with the expected field count, so a stray quote never consumes valid lines.
    """
    if (
        multiline
        and not (merged := materialize(_find_multiline_records(lines))).isEmpty()
    ):
        join_keys = ["file_name", "line_no"]
        consumed_lines = merged.select(
            "file_name", explode(sequence("line_no", "last_line_no")).alias("line_no")
        )
        lines = lookup_join(lines, consumed_lines, join_keys, "left_anti").unionByName(
            merged.drop("last_line_no")
        )
    text = col("line_text")
    return lines.withColumn(
        "line_text",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Find multiline records. Only their first and last lines have an odd quote count, so few lines are shuffled."""
    text = col("line_text")
    line_no = col("line_no")
    unbalanced = lines.where(
        (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1
    )
    # Replicate each line into the previous bucket so that each bucket of a file can be paired independently.
    bucket = floor(line_no / MAX_RECORD_LINES)
    bucket_window = Window.partitionBy("file_name", "stretch").orderBy(line_no)
    spans = materialize(
        unbalanced.withColumn("stretch", explode(array(bucket, bucket - 1)))
        .withColumn("last_line_no", lead(line_no).over(bucket_window))
        .where(
            (col("stretch") == bucket)
            & (col("last_line_no") - line_no < MAX_RECORD_LINES)
        )
        .where(ends_inside_quotes(text))
        .select(
            "file_name",
            "last_line_no",
            explode(sequence(line_no, "last_line_no")).alias("line_no"),
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct(line_no, text))).line_text, "\n"
    )
    records = (
        lookup_join(lines, spans, ["file_name", "line_no"])
        .groupBy("file_name", "last_line_no")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min(line_no).alias("line_no"),
            record_text.alias("line_text"),
        )
    )
    return records.where(
        (size(split_fields(text)) - len(TRANSACTION_COLUMNS)).isin(0, 1)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` (null if the quoting is malformed) and an ``is_skipped`` flag.

    A leading row index is dropped. Empty lines and headers are skipped wherever they appear in the file.
    """
    line = col("line_text")
    indexed_files = (
        lines.where(line.startswith(INDEXED_HEADER_START))
        .select("file_name")
        .distinct()
    )
    index_flags = materialize(indexed_files.withColumn("has_index", lit(True)))
    flagged = lookup_join(lines, index_flags, ["file_name"], "left")
    tokenized = flagged.withColumn("all_fields", _evaluate_once(split_fields(line)))
    without_index = F.slice("all_fields", 2, size("all_fields"))
    fields = when(col("has_index"), without_index).otherwise(col("all_fields"))
    is_header = get("fields", 0).eqNullSafe(TRANSACTION_COLUMNS[0])
    records = tokenized.select(*lines.columns, _evaluate_once(fields).alias("fields"))
    return records.withColumn("is_skipped", (line == "") | is_header)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed transaction columns and each line's ``status``: accepted, rejected or skipped.

    Rejected lines have a ``reason``. If values fail to parse, ``bad_column`` names the leftmost one.
    """
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    typed = split_lines(lines).withColumns(
        {
            column.name: parse_field(raw_fields[column.name], column.dataType)
            for column in TRANSACTION_SCHEMA
        }
    )
    first_bad_column = coalesce(
        *[when(isnull(name) & (raw_fields[name] != ""), name) for name in raw_fields]
    )
    reason = (
        when(col("is_skipped"), None)
        .when(isnull("fields"), "quoting")
        .when(size("fields") != len(TRANSACTION_COLUMNS), "field_count")
        .when(raw_fields["transaction_id"] == "", "missing_id")
        .when(isnotnull("unreadable"), "bad_value")
    )
    status = (
        when(col("is_skipped"), "skipped")
        .when(isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    return (
        typed.withColumn("unreadable", _evaluate_once(first_bad_column))
        .withColumn("reason", reason)
        .withColumns(
            {
                "status": status,
                "bad_column": when(col("reason") == "bad_value", col("unreadable")),
            }
        )
        .drop("fields", "is_skipped", "unreadable")
    )


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Run ``parse_lines`` and materialize the result for reuse. Only rejected lines retain their raw text."""
    rejected_text = when(col("status") == "rejected", col("line_text"))
    return materialize(parse_lines(lines).withColumn("line_text", rejected_text))


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("status") == "accepted").select(
        "line_id", *TRANSACTION_COLUMNS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.where(isnotnull("reason"))
    return rejected.select(
        "line_id", "file_name", "line_no", "reason", "bad_column", "line_text"
    )


def load_ledger(parsed: DataFrame) -> DataFrame:
    """Count each file's lines in total and by status, along with its accepted returns."""
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[
            count_if(status == name).alias(f"n_{name}")
            for name in ("skipped", "rejected", "accepted")
        ],
        count_if((status == "accepted") & (col("returned") == 1)).alias("n_returned"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count values by type for each file and column, and infer the narrowest type that fits them all.

    An empty field widens an integer column to double, as in dataframe readers that use NaN for missing values.
    """
    records = split_lines(lines).where(
        ~col("is_skipped") & (size("fields") == len(TRANSACTION_COLUMNS))
    )
    fields = records.select("file_name", posexplode("fields").alias("index", "field"))
    field = col("field")
    value_type = (
        when(field == "", "empty")
        .when(field.rlike(INTEGER_PATTERN), "integer")
        .when(field.rlike(NUMBER_PATTERN), "decimal")
        .otherwise("other")
    )
    value_types = ("empty", "integer", "decimal", "other")
    counts = (
        fields.withColumn("form", value_type)
        .groupBy("file_name", "index")
        .agg(
            *[count_if(col("form") == name).alias(f"n_{name}") for name in value_types]
        )
    )
    inferred_type = (
        when(col("n_other") > 0, "string")
        .when(col("n_decimal") + col("n_empty") > 0, "double")
        .otherwise("bigint")
    )
    return counts.select(
        "file_name",
        get(lit(list(TRANSACTION_COLUMNS)), "index").alias("column_name"),
        *[f"n_{name}" for name in value_types],
        inferred_type.alias("inferred_type"),
    )
