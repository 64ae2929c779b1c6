"""Column expressions for strings and arrays that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    zip_with,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 64


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def null_safe_key(column: str) -> Column:
    """Build a non-null join key, so that null values match each other like any other value."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix sum or prefix maximum of an integer array, starting from 0.

    Appending to an array copies it, so the scan runs within small blocks and once across the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        prefixes = aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )
        return F.slice(prefixes, 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of ``start`` (inclusive) and ``end`` (exclusive) code point offsets.

    Avoids ``substring``, which would rescan the text from the beginning for every span.
    """

    def slice_spans(chars: Column) -> Column:
        return transform(
            spans,
            lambda span: array_join(
                F.slice(chars, span.start + 1, span.end - span.start), ""
            ),
        )

    return let(split(text, ""), slice_spans)
