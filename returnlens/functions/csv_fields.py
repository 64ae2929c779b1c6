"""Strict parsing of CSV lines and fields.

Spark's CSV reader repairs stray quotes, accepts formats such as ``+1`` or ``1e3``, and does not
report why a line is malformed. Ingesting exports requires strict validation and rejection reasons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): NUMBER_PATTERN,
    DateType(): DATE_PATTERN,
}

# Match a comma followed by a quoted or unquoted field. Possessive quantifiers prevent backtracking,
# so matching takes linear time and constant stack space for any line length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',("{_QUOTED_TEXT}"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    delimited = concat(lit(","), line)
    fields = transform(regexp_extract_all(delimited, lit(_COMMA_AND_FIELD), 1), unquote)
    is_well_formed = delimited.rlike(rf"\A(?:{_COMMA_AND_FIELD})++\z")
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends with an unterminated quoted field."""
    return concat(lit(","), line).rlike(
        rf'\A(?:{_COMMA_AND_FIELD}(?=,))*+,"{_QUOTED_TEXT}\z'
    )


def plain_decimal(column: str) -> Column:
    """Format a double at full precision without the scientific notation Spark uses at >= 1e7 and < 0.001."""
    text = f"string(`{column}`)"
    digits = f"translate(substring_index({text}, 'E', 1), '-.', '')"
    decimal_pos = f"(int(substring_index({text}, 'E', -1)) + 1)"
    padded = f"rpad({digits}, greatest(length({digits}), {decimal_pos} + 1), '0')"
    return expr(f"""
        CASE WHEN NOT contains({text}, 'E') THEN {text} ELSE if(`{column}` < 0, '-', '') || CASE
            WHEN {decimal_pos} > 0 THEN left({padded}, {decimal_pos}) || '.' || substr({padded}, {decimal_pos} + 1)
            ELSE '0.' || repeat('0', -{decimal_pos}) || {digits}
        END END
    """)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid."""
    if data_type == StringType():
        return nullif(field, lit(""))
    value = when(field.rlike(_PATTERNS[data_type]), field.try_cast(data_type))
    if data_type == DoubleType():
        return when(F.abs(value) < float("inf"), value)
    return value
