"""Streaming jobs: out-of-order arrival, redelivery across batches, restarts.

All records are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from salesmart.plans.files import Files
from salesmart.plans.workspace import run_warehouse
from salesmart.schemas import RAW_SCHEMA, SOURCE_SCHEMAS, nullable
from salesmart.streaming import line_stream as LS

UTC = timezone.utc


def _t(hour, minute=0):
    return datetime(2025, 3, 1, hour, minute, tzinfo=UTC)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _payload(code, customer, day):
    return f'{{"code": {code}, "customer": {customer}, "orderdate": "2025-02-{day:02d}T10:00:00"}}'


def test_order_summary_from_orders_and_lines_in_any_order(spark):
    wh = run_warehouse(spark, "test-stream-summary")
    orders, lines = f"{wh.root}/_landing/orders", f"{wh.root}/_landing/lines"
    customers = spark.createDataFrame([(7, "Ann", "ann@example.org")], "code long, name string, email string")
    products = spark.createDataFrame([(1, "cup", Decimal("2.50"))], "code long, description string, sale_value decimal(18,2)")

    def arrive(new_orders, new_lines):
        for rows, name, folder in ((new_orders, "tborders", orders), (new_lines, "tborderdetail", lines)):
            spark.createDataFrame(rows, nullable(SOURCE_SCHEMAS[name])).coalesce(1).write.mode("append").parquet(folder)
        found = LS.order_summary_stream(wh, orders, lines, customers, products)
        return {r.order_code: (r.customer_name, r.total_items, r.total_revenue) for r in found.collect()}

    def line(order, quantity, product=1):
        values = {"orders": order, "product": product, "quantity": quantity, "salesvalue": Decimal(1)}
        return tuple(values[f.name] for f in SOURCE_SCHEMAS["tborderdetail"].fields)

    def order(code, customer):
        values = {"code": code, "customer": customer, "orderdate": _t(10)}
        return tuple(values[f.name] for f in SOURCE_SCHEMAS["tborders"].fields)

    assert arrive([order(1, 7), order(2, None)], [line(1, 3), line(3, 1), line(None, 5)]) == {1: ("Ann", 3, Decimal("7.50"))}
    # An order after its line, a repeated line, and one of an unknown product.
    assert arrive([order(3, 8)], [line(1, 3), line(3, 2, product=9)]) == {
        1: ("Ann", 6, Decimal("15.00")), 3: ("", 3, Decimal("2.50"))}
    # Batches do not carry every order that ever came along with them.
    files = Files(spark)
    checkpoints = files.folders(f"{wh.root}/_streams")
    assert checkpoints and not any(files.exists(f"{folder}/state") for folder in checkpoints)


def _land_lines(spark, landing, *files):
    for rows in files:
        lines = spark.createDataFrame(rows, "orders long, product long, quantity int, salesvalue decimal(18,2)")
        lines.select(*SOURCE_SCHEMAS["tborderdetail"].names).coalesce(1).write.mode("append").parquet(landing)


def _products(spark):
    return spark.createDataFrame([(1, "cup", Decimal("2.50"))], "code long, description string, sale_value decimal(18,2)")


def test_months_are_exact_across_batches_and_published_once_a_run(spark):
    wh = run_warehouse(spark, "test-stream-months")
    landing = f"{wh.root}/_landing/lines"
    # Order 3 is there twice, in two months.
    orders = spark.createDataFrame([(1, _t(10)), (2, _t(11)), (3, _t(12)), (3, datetime(2025, 4, 1, tzinfo=UTC)), (4, _t(1))],
                                   "code long, order_date timestamp")

    def arrive(*files):
        _land_lines(spark, landing, *files)
        found = LS.monthly_revenue_stream(wh, landing, orders, _products(spark), files_per_batch=1)
        return sorted((r.period, r.total_orders, r.total_revenue) for r in found.collect())

    assert arrive([(1, 1, 2, None), (9, 1, 1, None)], [(1, 1, 1, None), (2, 7, 5, None)]) == [("2025-03", 2, Decimal("7.50"))]
    assert arrive([(1, 1, 1, None)], [(3, 1, 4, None), (None, 1, 1, None)]) == [
        ("2025-03", 3, Decimal("20.00")), ("2025-04", 1, Decimal("10.00"))]
    assert len(Files(spark).folders(f"{wh.root}/gold/monthly_revenue")) == 2


def test_batches_of_lines_do_not_take_the_products_through_the_driver(spark):
    wh = run_warehouse(spark, "test-stream-enrich")
    landing = f"{wh.root}/_landing/lines"
    _land_lines(spark, landing, [(1, 1, 2, None)], [(1, 1, 2, None), (2, 7, 5, None)])
    largest = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(largest, "1b")  # any broadcast fails
    try:
        found = LS.enrich_lines_stream(wh, landing, _products(spark), files_per_batch=1)
    finally:
        spark.conf.unset(largest)
    assert sorted((r.orders_code, r.product_description, r.quantity) for r in found.collect()) == [
        (1, "cup", 2), (1, "cup", 2), (2, "", 5)]
