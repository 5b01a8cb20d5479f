"""Check each job's columns against the docs and its rows against reference SQL run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from martkit.jobs import all_jobs, read_reference_sql
from martkit.session import temporary_settings
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import LARGE_DATA_SETTINGS

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if read_reference_sql(job)]
SETTINGS = {"sample_dir": {}, "odd_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}
# These jobs return one row for each feature in a fixed list, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"chi_square_selection": 4, "logistic_gradient_descent": 10}


def documented_columns(job):
    text = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    return re.search(rf"^\| `{job.__name__}` \|.*\| (.*) \|$", text, re.MULTILINE)[
        1
    ].split(", ")


def compare(session, job, data_dir, settings):
    with temporary_settings(session, settings):
        result = job(session, data_dir)
        assert_matches_sql(result, data_dir, read_reference_sql(job))
    assert result.columns == documented_columns(job)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently in separate sessions and yield their futures.

    Jobs that publish to fixed table names run serially.
    """
    futures = {}
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        for item in request.session.items:
            if "comparisons" in item.fixturenames:
                name, tables = (
                    item.callspec.params["name"],
                    item.callspec.params["tables"],
                )
                pool = (
                    serial_pool
                    if name.startswith(("gold_", "database_"))
                    else parallel_pool
                )
                case = JOBS[name], request.getfixturevalue(tables), SETTINGS[tables]
                futures[name, tables] = pool.submit(compare, spark.newSession(), *case)
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    assert result.columns == documented_columns(JOBS[name])
    assert result.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
