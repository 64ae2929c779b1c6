"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

import pytest

from returnlens.cli import find_jobs
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in find_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_data(spark, awkward_data, name):
    assert_matches_sql(JOBS[name], spark, awkward_data)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(JOBS[name], spark, small_data)
