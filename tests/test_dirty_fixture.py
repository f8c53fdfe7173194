"""Hand-built rows covering every cleaning rule, with hand-derived results.

All rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import gold as G
from salesmart.operators import quality as Q
from salesmart.operators import silver as S
from salesmart.schemas import SOURCE_SCHEMAS, nullable

UTC = timezone.utc
T0 = datetime(2027, 1, 1, tzinfo=UTC)


def _utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _bronze(spark, name, data):
    df = spark.createDataFrame(data, nullable(SOURCE_SCHEMAS[name]))
    return df.withColumn("_emitted_at", F.lit(T0)).withColumn("_normalized_at", F.lit(T0))


@pytest.fixture(scope="module")
def silver(spark):
    d = Decimal
    categories = _bronze(spark, "tbcategories", [(1, "Tools"), (2, "Tools"), (3, None), (None, "Ghost")])
    products = _bronze(spark, "tbproducts", [
        (1, "Hammer", d("10.00"), 1, 1),
        (2, "Wrench", d("19.90"), 2, 2),
        (3, None, None, None, None),
        (4, "Pin", d("0.25"), 1, 3),
        (5, "Unsold", d("7.00"), 0, 1),
        (None, "Ghost", d("1.00"), 1, 1),
    ])
    customers = _bronze(spark, "tbcustomers", [
        (1, "Ada", "1 A St", "555", "ada@example.com", datetime(1965, 3, 4, 12, 0)),
        (2, "Ada", None, None, "ada@example.com", None),
        (3, "Bo", None, None, "bo@example.com", None),
        (None, "Ghost", None, None, None, None),
    ])
    orders = _bronze(spark, "tborders", [
        (1, 1, _utc("2024-01-31T23:59:00")),
        (2, 2, _utc("2024-02-01T00:01:00")),
        (3, 3, _utc("2024-04-10T10:00:00")),
        (4, None, _utc("2024-05-10T10:00:00")),
        (5, 3, _utc("2024-06-10T10:00:00")),
        (None, 1, _utc("2024-06-11T10:00:00")),
    ])
    lines = _bronze(spark, "tborderdetail", [
        (1, 1, 2, d("5.00")),
        (1, 1, 2, d("5.00")),
        (2, 2, 1, None),
        (3, 3, None, d("1.00")),
        (4, 4, 1, d("0.25")),
        (99, 4, 1, d("3.00")),
        (1, 77, 1, d("10.00")),
        (None, 1, 1, d("1.00")),
        (1, None, 1, d("1.00")),
    ])
    return S.build_silver({
        "tbcategories": categories, "tbcustomers": customers, "tbproducts": products,
        "tborders": orders, "tborderdetail": lines,
    })


def test_silver_keeps_and_defaults(silver):
    counts = {n: df.count() for n, df in silver.items()}
    assert counts == {"silver_categories": 3, "silver_customers": 3, "silver_products": 5,
                      "silver_orders": 5, "silver_order_details": 7}
    p3 = silver["silver_products"].where("code = 3").first()
    assert (p3.description, p3.sale_value, p3.is_active, p3.category_code, p3.category_description) == (
        "", Decimal("0.00"), False, 0, "")
    o4 = silver["silver_orders"].where("code = 4").first()
    assert (o4.customer_code, o4.customer_name, o4.customer_email) == (0, "", "")
    ada = silver["silver_customers"].where("code = 1").first()
    assert ada.birth_date.isoformat() == "1965-03-04"


def test_order_summary(silver):
    g = G.gold_order_summary(silver["silver_orders"], silver["silver_order_details"])
    got = {r.order_code: (r.total_items, r.total_revenue, r.avg_item_value) for r in g.collect()}
    assert got == {
        1: (4, Decimal("40.00"), 10.0),
        2: (1, Decimal("19.90"), 19.9),
        3: (0, Decimal("0.00"), None),
        4: (2, Decimal("0.25"), 0.12),
    }


def test_sales_by_product(silver):
    g = G.gold_sales_by_product(silver["silver_order_details"], silver["silver_products"])
    got = {r.product_code: (r.is_active, r.total_orders, r.total_quantity, r.total_revenue, r.avg_sale_value)
           for r in g.collect()}
    assert got == {
        1: (True, 2, 5, Decimal("50.00"), 10.0),
        2: (False, 1, 1, Decimal("19.90"), 19.9),
        3: (False, 1, 0, Decimal("0.00"), None),
        4: (True, 1, 1, Decimal("0.25"), 0.25),
    }


def test_sales_by_category(silver):
    g = G.gold_sales_by_category(silver["silver_order_details"], silver["silver_products"])
    got = {r.category_description: (r.total_products_sold, r.total_quantity, r.total_revenue, r.revenue_share_pct)
           for r in g.collect()}
    assert got == {"": (2, 1, Decimal("0.25"), 0.36), "Tools": (2, 6, Decimal("69.90"), 99.64)}


def test_sales_by_customer(silver):
    g = G.gold_sales_by_customer(silver["silver_orders"], silver["silver_order_details"])
    got = {r.customer_name: (r.total_orders, r.total_revenue, r.avg_order_value, r.days_as_customer)
           for r in g.collect()}
    assert got == {
        "": (1, Decimal("0.25"), 0.25, 0),
        "Ada": (2, Decimal("59.90"), 29.95, 1),
        "Bo": (1, Decimal("0.00"), 0.0, 0),
    }


def test_sales_by_period(silver):
    g = G.gold_sales_by_period(silver["silver_orders"], silver["silver_order_details"])
    got = [(r.period, r.total_orders, r.total_revenue, r.prev_month_revenue, r.mom_growth_pct)
           for r in g.orderBy("year", "month").collect()]
    assert got == [
        ("2024-01", 1, Decimal("40.00"), None, None),
        ("2024-02", 1, Decimal("19.90"), Decimal("40.00"), -50.25),
        ("2024-04", 1, Decimal("0.00"), Decimal("19.90"), -100.0),
        ("2024-05", 1, Decimal("0.25"), None, None),
    ]


def test_exactly_five_checks_fail(silver):
    gold = G.build_gold(silver)
    report = Q.quality_silver(silver).unionByName(Q.quality_gold(gold))
    all_rows = report.collect()
    assert len(all_rows) == 48
    failed = sorted((r.table_name, r.column_name, r.check_name, r.failures)
                    for r in all_rows if r.failures)
    assert failed == [
        ("gold_order_summary", "avg_item_value", "not_null", 1),
        ("silver_order_details", "orders_code", "relationships", 1),
        ("silver_order_details", "product_code", "relationships", 1),
        ("silver_orders", "customer_code", "relationships", 1),
        ("silver_products", "category_code", "relationships", 1),
    ]
    assert all(r.should_warn == r.should_error == (r.failures != 0) for r in all_rows)
