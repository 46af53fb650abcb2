"""Tests that jobs fully specified by reference SQL match it exactly on realistic and edge-case data."""

import sys
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tablewarden.cli import discover_jobs
from tests.helpers import assert_same_table, sql


def get_job_sql(job):
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if absent."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently because a single job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is sys.modules[__name__]
    ]
    job_names = dict.fromkeys(params["name"] for params in selected_params)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), JOBS_WITH_SQL[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), sql(data_dir, get_job_sql(JOBS_WITH_SQL[name]))
    )
