"""Plan shape: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from salesmart import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["gold_order_summary", "gold_sales_by_product", "gold_sales_by_category",
                                  "gold_sales_by_customer", "gold_sales_by_period"])
def test_marts_stay_in_the_jvm(spark, small, name):
    plan = _plan(jobs.gold_in_memory(spark, small)[name])
    for word in FORBIDDEN:
        assert word not in plan


def test_line_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.gold_in_memory(spark, small)["gold_sales_by_category"])
    scans = [line for line in plan.splitlines() if "tborderdetail" in line and "ReadSchema" in line]
    assert scans
    assert all("salesvalue" not in s for s in scans)


def test_silver_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.silver_in_memory(spark, small)["silver_order_details"])
    assert "PushedFilters: [IsNotNull(orders), IsNotNull(product)]" in plan
