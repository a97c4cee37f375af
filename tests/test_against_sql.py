"""Check that every job with a reference DuckDB SQL query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import assert_matches_sql


def _discover_sql_cases(*module_names):
    for module_name in module_names:
        job_module = import_module(f"tallywing.{module_name}")
        sql_module = import_module(f"tallywing.{module_name}_sql")
        for name, job in inspect.getmembers(job_module, inspect.isfunction):
            if job.__module__ == job_module.__name__ and (
                sql := getattr(sql_module, f"{name.upper()}_SQL", None)
            ):
                yield name, (job, sql)


_PACKAGES = ("plans", "quality", "incremental", "analytics", "streaming")
CASES = dict(
    _discover_sql_cases(*(f"{package}.queries" for package in _PACKAGES), "plans.steps")
)


@pytest.fixture(
    scope="module", params=["data_dir", "awkward_data_dir", "empty_data_dir"]
)
def comparisons(request, spark):
    """Run the selected comparisons for one data directory concurrently; a serial run would leave most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job, sql):
        assert_matches_sql(job(spark, input_dir), input_dir, sql)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, *case)
        for name, case in CASES.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
