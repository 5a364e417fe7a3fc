"""Test each job against its reference SQL on sample, edge-case and empty tables and on a live store."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyflow.plans.catalog import jobs
from tallyflow.plans.expected import load_expected_sql, sql_files
from tallyflow.session import scoped_settings
from tests.comparison import (
    CASE_SETTING,
    assert_matches_sql,
    explain_plan,
    written_plans,
)
from tests.conftest import LARGE_DATA_SETTINGS

JOBS = jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(sql_files()))
REPORT_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if re.search("analytics|dashboards|health", JOBS[name].__module__)
]
CASES = [
    *[("sample", name) for name in JOBS_WITH_SQL],
    *[("awkward", name) for name in JOBS_WITH_SQL],
    *[("live", name) for name in REPORT_JOBS],
    *[("empty", name) for name in sorted(JOBS)],
]


def check(spark, folder: str, name: str, settings: dict, written: dict) -> None:
    with scoped_settings(spark, settings | {CASE_SETTING: name}):
        result = JOBS[name](spark, folder)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result, folder, load_expected_sql(name))
        else:
            assert result.isEmpty()
        for plan in (explain_plan(result), *written[name]):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
            )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently in separate sessions, since query planning dominates small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def submit_case(tables: str, name: str):
        settings = LARGE_DATA_SETTINGS if tables == "awkward" else {}
        return pool.submit(
            check,
            spark.newSession(),
            request.getfixturevalue(tables),
            name,
            settings,
            written,
        )

    with written_plans() as written, ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): submit_case(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()
