"""Check each job that has a reference SQL query against it on the sample, edge-case and empty datasets."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import JOBS
from tests.compare import assert_matches_sql
from tests.conftest import NO_BROADCAST, new_session

SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
SETTINGS_BY_DATASET = {"sample_dir": {}, "odd_dir": NO_BROADCAST, "empty_dir": {}}
UNWANTED_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def check(spark, name, data_dir, settings):
    result_df = JOBS[name](new_session(spark, settings), data_dir)
    if SQL_BY_JOB[name]:
        assert_matches_sql(result_df, data_dir, SQL_BY_JOB[name])
    else:
        assert result_df.isEmpty()
    assert not re.findall(
        UNWANTED_OPERATORS, result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run all selected checks concurrently, since one job cannot saturate the cores on inputs this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check,
            spark,
            case["name"],
            request.getfixturevalue(case["data"]),
            SETTINGS_BY_DATASET[case["data"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("name", [name for name, sql in SQL_BY_JOB.items() if sql])
def test_job_matches_reference_sql(checks, name, data):
    checks[name, data].result()


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name, sql in SQL_BY_JOB.items() if not sql])
def test_job_without_sql_returns_no_rows_for_empty_input(checks, name, data):
    checks[name, data].result()
