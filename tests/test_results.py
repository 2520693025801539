"""Tests that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from ledgerwatch.jobs import JOBS
from tests.helpers import assert_same_rows, run_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


REFERENCE_QUERIES = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, REFERENCE_QUERIES[name])
    assert expected, "the tables must give the job something to find"
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)
