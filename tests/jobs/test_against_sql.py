"""Check that every job with reference SQL matches the DuckDB result and has a scalable physical plan."""

import inspect
import re

import pytest

from millrace.jobs import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan, started_together

SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in discover_jobs().items()
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started_together(request, discover_jobs(), spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("job", [name for name, sql in SQL_BY_JOB.items() if sql])
def test_job_matches_reference_sql(results, data_dir, job):
    df = results[job].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    assert_matches_sql(df, SQL_BY_JOB[job], data_dir)
