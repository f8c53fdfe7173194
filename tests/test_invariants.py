"""Invariants: clean-data revenue agreement and independence from partitioning."""

from __future__ import annotations

from helpers import rows
from salesmart import jobs


def test_marts_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = {n: rows(df) for n, df in jobs.gold_in_memory(spark, small).items()}
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = {n: rows(df) for n, df in jobs.gold_in_memory(spark, small).items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_order_marts_agree_on_revenue(spark, small):
    gold = jobs.gold_in_memory(spark, small)
    totals = {
        n: gold[n].agg({"total_revenue": "sum"}).first()[0]
        for n in ("gold_order_summary", "gold_sales_by_customer", "gold_sales_by_period")
    }
    assert len(set(totals.values())) == 1
    by_product = gold["gold_sales_by_product"].agg({"total_revenue": "sum"}).first()[0]
    by_category = gold["gold_sales_by_category"].agg({"total_revenue": "sum"}).first()[0]
    assert by_product == by_category
