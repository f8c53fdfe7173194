"""Account merging, scores, baskets and table profiles on small hand-worked rows."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from salesmart import jobs
from salesmart.operators import demand
from salesmart.operators.customers import merge_accounts, rfm_scores, values_at
from salesmart.operators.demand import products_bought_together
from salesmart.plans.profile import profile_table


def test_accounts_are_merged_along_chains(spark):
    """The contact data is made up for the test."""
    rows = [(5, "Ann", "1", "a@x"), (2, "ANN ", " 1", "b@x"), (9, "Bo", "2", " B@X"), (7, "Bo", None, None), (8, " ", "2", ""),
            (3, "Cy", "", "  "), (4, "Cy", "", None)]
    merged = merge_accounts(spark.createDataFrame(rows, "code long, Name string, Phone string, Email string"))
    assert {tuple(r) for r in merged.collect()} == {
        (5, 2, 3), (2, 2, 3), (9, 2, 3), (7, 7, 1), (8, 8, 1), (3, 3, 1), (4, 4, 1)}


def _mart(spark, rows):
    return spark.createDataFrame(
        [(str(i), "", orders, Decimal(revenue), datetime(2026, 1, day, 12)) for i, (orders, revenue, day) in enumerate(rows)],
        "customer_name string, customer_email string, total_orders long, total_revenue decimal(38,2), last_order_date timestamp")


def test_scores_equal_their_definition(spark):
    for n in (1, 2, 4, 5, 6, 11, 23):
        rows = [(i * 7 % 5, i * i % 9, 1 + i * 3 % 20) for i in range(n)]
        found = rfm_scores(_mart(spark, rows)).collect()
        for r in found:
            own = rows[int(r["customer_name"])]
            expected = [1 + 5 * sum(other[k] < own[k] for other in rows) // n for k in (2, 0, 1)]
            assert [r["recency_score"], r["frequency_score"], r["monetary_score"]] == expected
        assert len(found) == n
    assert rfm_scores(_mart(spark, [])).collect() == []


def test_values_at_places(spark):
    df = spark.createDataFrame([(v, i) for i, v in enumerate([4, 1, 1, 1, 9, 4])], "v long, i long").repartition(3)
    assert values_at(df, "v", ["i"], [1, 3, 4, 5, 6]) == [1, 1, 4, 4, 9]


def test_companions(spark):
    lines = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (4, 10), (4, 99)],
                                  "orders_code long, product_code long")
    products = spark.createDataFrame([(10,), (20,), (30,)], "code long")
    found = {tuple(r) for r in products_bought_together(lines, products, companions=1).collect()}
    assert found == {(10, 1, 20, 2, 1.0), (20, 1, 10, 2, 1.0), (30, 1, 10, 1, 1.0)}


def test_more_lines_are_paired_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(demand, "LINES_PER_TASK", 2)
    lines = spark.range(154).selectExpr("id div 2 orders_code", "id % 2 product_code")
    found = products_bought_together(lines, spark.range(2).withColumnRenamed("id", "code"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1, 77, 1.0), (1, 1, 0, 77, 1.0)}
    assert re.search(r"hashpartitioning\(orders_code#\d+L?, 77\)", found._jdf.queryExecution().toString())


def test_profile_counts_nulls_and_distinct_values(spark):
    df = spark.createDataFrame([(None, 0.0, 1), ("", -0.0, 1), ("a", 2.5, 1), ("A", None, 1)], "`a.b` string, c double, _load int")
    assert [tuple(r) for r in profile_table(df).collect()] == [("a.b", 4, 1, 3), ("c", 4, 1, 2)]


def test_profile_covers_every_column(spark, odd):
    found = jobs.warehouse_profile(spark, odd).collect()
    assert len(found) == 80
    assert all(r["null_rows"] + r["distinct_values"] <= r["total_rows"] for r in found)
