"""Compare each SQL-expressible job against DuckDB on sample data mixed with edge cases."""

import pytest

from tests.support.comparing import assert_same_table, run_sql
from tests.support.stated import JOBS, REFERENCE_SQL
from tests.support.together import run_cases


@pytest.fixture(scope="module")
def results(request, spark, tables):
    def run_job(name):
        return JOBS[name](spark, tables).toArrow()

    return run_cases(request, test_job_matches_its_sql, run_job)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_its_sql(tables, results, name):
    expected = run_sql(REFERENCE_SQL[name], tables)
    assert len(expected) > 0
    assert_same_table(results[name].result(), expected)
