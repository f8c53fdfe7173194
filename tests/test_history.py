"""Order history: latest versions, merge law, incremental sync and catch-up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from salesmart import jobs
from salesmart.operators.history import merge_snapshot
from salesmart.plans.layers import Warehouse
from salesmart.plans.workspace import WAREHOUSE_CONF
from salesmart.sources import read_source

UTC = timezone.utc


def test_merge_twice_gives_only_unchanged_and_delete(spark, small):
    target = jobs.raw_latest_orders(spark, small)
    snapshot = read_source(spark, small, "tborders")
    once = merge_snapshot(target, snapshot).cache()
    twice = merge_snapshot(once, snapshot)
    actions = {r.action for r in twice.select("action").distinct().collect()}
    assert actions <= {"unchanged", "delete"}
    a = once.select("code", "customer", "orderdate")
    b = twice.select("code", "customer", "orderdate")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _brute_force_rounds(times, batch):
    """Round per order time, by walking the sorted times one by one."""
    counts = {}
    for t in times:
        counts[t] = counts.get(t, 0) + 1
    rounds, r, taken = {}, 1, 0
    for t in sorted(counts):
        rounds[t] = r
        taken += counts[t]
        if taken >= batch:
            r, taken = r + 1, 0
    return rounds


def test_results_stay_when_the_job_runs_again(spark, small, odd):
    for job in (jobs.incremental_sync, jobs.sync_catch_up):
        first = job(spark, small)
        before = first.count()
        job(spark, odd)
        assert first.count() == before


def test_lasting_warehouse_continues_from_its_cursor(spark, small, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "lake"))
    try:
        first = jobs.incremental_sync(spark, small).count()
        assert first > 0 and jobs.incremental_sync(spark, small).count() == 0
        with pytest.raises(ValueError):
            Warehouse(spark, str(tmp_path / "other")).ensure_layer("bronze")
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
