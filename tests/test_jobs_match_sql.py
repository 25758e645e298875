"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import importlib
import importlib.util

import pytest

from clubflow.cli import find_jobs
from tests.helpers import assert_matches_sql, run_sql


def find_jobs_with_sql():
    for name, job in find_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if sql:
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert run_sql(data_dir, sql).num_rows > 0
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
