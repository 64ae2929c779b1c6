"""Order-independent row comparison with float tolerance, and checks of jobs against their reference SQL."""

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession

from returnlens.cli import Job
from returnlens.schema import TABLE_SCHEMAS

TOLERANCE = 1e-9


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_same, actual_row, expected_row)
        ), f"{tuple(actual_row)} is not {tuple(expected_row)}"


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(query: str, data_dir: str | Path):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(query)


def assert_matches_sql(
    job: Job, spark: SparkSession, data_dir: str | Path, **options: object
) -> None:
    result = job(spark, str(data_dir), **options)
    expected = run_sql(get_reference_sql(job), data_dir)
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())
