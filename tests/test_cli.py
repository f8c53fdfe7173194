"""The command-line runner lists every named job of the library."""

from __future__ import annotations

from salesmart.__main__ import job_names


def test_cli_offers_every_named_job():
    names = set(job_names())
    for expected in ("entry_monthly_trend", "gold_sales_by_period", "quality_gold", "incremental_sync",
                     "sync_catch_up", "orders_upsert_merge", "approx_top_products", "line_value_by_product"):
        assert expected in names
    assert not any(n.startswith("_") for n in names)
    assert len(names) >= 50
