"""Column expression helpers shared across operators."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_format,
    format_string,
    isnull,
    lit,
    try_element_at,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(isnull, columns), lit(False))


def map_lookup(
    key_col: str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up the string column ``key_col`` in a small mapping, returning ``default`` for missing keys."""
    if not mapping:
        return lit(default)
    map_expr = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(map_expr, col(key_col)), lit(default))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def verdict(
    condition: Column, pass_label: str = "PASS", fail_label: str = "FAIL"
) -> Column:
    """Map a check result to a status label. A null condition counts as a failure."""
    return when(condition, pass_label).otherwise(fail_label)


def year_month(date_col: str) -> Column:
    """Format a date or TIMESTAMP_NTZ column as yyyy-MM, independent of the session time zone."""
    return date_format(col(date_col).cast("date"), "yyyy-MM")


def format_number(number: Column, pattern: str) -> Column:
    """Format a number for reports using a printf pattern. Nulls become ``n/a``."""
    return when(number.isNotNull(), format_string(pattern, number)).otherwise("n/a")


def format_percent(fraction: Column) -> Column:
    return format_number(fraction * 100, "%.1f%%")
