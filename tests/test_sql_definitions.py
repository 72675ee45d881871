"""Verify that each job with a SQL definition returns the same columns, types and rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopstrata.catalog import JOBS
from shopstrata.sql_definitions import has_definition
from tests.comparison import assert_matches_definition, get_physical_plan

SORTED_REPORTS = (
    "rfm_best_customers",
    "segment_profiles",
    "cohort_retention",
    "segment_category_affinity",
    "at_risk_outreach",
)


def check(spark, job: str, data_dir: str) -> None:
    result_df = JOBS[job](spark, data_dir)
    assert_matches_definition(result_df, job, data_dir, in_order=job in SORTED_REPORTS)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected test cases concurrently and yield their futures, keyed by (job, shop).

    On small tables, a job spends most of its time in query planning, which uses a single core.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    data_dirs = {case["shop"]: request.getfixturevalue(case["shop"]) for case in cases}
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["shop"]): pool.submit(
            check, spark, case["job"], data_dirs[case["shop"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if has_definition(name)])
@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop", "shop_without_orders"])
def test_job_matches_its_definition(checks, shop, job):
    checks[job, shop].result()
