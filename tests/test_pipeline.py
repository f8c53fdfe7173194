"""Refresh jobs: build order, stop on failure, checks after publishing, reruns."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from helpers import rows
from salesmart import jobs
from salesmart.plans import refresh as P
from salesmart.plans.quarantine import quarantine_orders
from salesmart.plans.workspace import run_warehouse
from salesmart.sources import read_source

UTC = timezone.utc
LOAD_TIMES = {"_ingested_at", "_normalized_at"}


def test_quarantine_plus_good_rows_are_all_raw_rows(spark, odd):
    wh = run_warehouse(spark, "test-quarantine")
    raw = read_source(spark, odd, "raw_tborders")
    good, bad = quarantine_orders(wh, raw)
    assert good.count() + bad.count() == raw.count()
    ids = good.select("_row_id").unionAll(bad.select("_row_id"))
    assert ids.exceptAll(raw.select("_row_id")).count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "invalid_json", "missing_code", "bad_orderdate"}
