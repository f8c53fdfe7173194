"""Estimates stay within their promised error of the exact answers."""

from __future__ import annotations

from salesmart import jobs


def test_distinct_orders_by_period_within_five_percent(spark, odd):
    exact = {r.period: r.total_orders for r in jobs.gold_in_memory(spark, odd)["gold_sales_by_period"].collect()}
    approx = {r.period: r.approx_orders for r in jobs.approx_distinct_orders_by_period(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_products_sold_by_category_within_five_percent(spark, odd):
    exact = {r.category_description: r.total_products_sold
             for r in jobs.gold_in_memory(spark, odd)["gold_sales_by_category"].collect()}
    approx = {r.category_description: r.approx_products_sold
              for r in jobs.approx_products_sold_by_category(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_products_bounds(spark, odd):
    per_product = {r.product_code: r.total_quantity
                   for r in jobs.gold_in_memory(spark, odd)["gold_sales_by_product"].collect()}
    n = sum(per_product.values())
    listed = {r.product_code: r.est_quantity for r in jobs.approx_top_products(spark, odd).collect()}
    for code, q in per_product.items():
        if q >= 0.01 * n:
            assert code in listed
        if q < 0.005 * n:
            assert code not in listed
    assert all(abs(est - per_product[c]) <= 0.001 * n for c, est in listed.items())
