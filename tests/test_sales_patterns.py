"""Unusual days, active customers, storage by two keys and changing payload fields, on rows that the test makes."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.unusual_days import revenue_unusual_days
from salesmart.plans import activity, two_key_storage
from salesmart.plans.workspace import run_warehouse
from salesmart.sources.envelope import parsed_orders
from salesmart.sources.payload_fields import field_changes, tolerant_orders

START = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def sales(spark, amounts):
    orders = spark.createDataFrame([(i, START + timedelta(days=i)) for i in range(len(amounts))], "code long, order_date timestamp")
    lines = spark.createDataFrame([(i, a, Decimal("1.00")) for i, a in enumerate(amounts) if a is not None],
                                  "orders_code long, quantity int, sale_value decimal(18,2)")
    return orders, lines


def test_planted_days_are_found(spark):
    rng = random.Random(2)
    amounts = [1000 + i + 300 * (i % 7 == 5) + rng.randint(-9, 9) for i in range(200)]
    amounts[60], amounts[61], amounts[120] = 2500, None, 150
    found = {r["day"]: (r["kind"], r["revenue"]) for r in revenue_unusual_days(*sales(spark, amounts)).collect()}
    day = START.date()
    assert found == {day + timedelta(60): ("peak", 2500), day + timedelta(61): ("gap", 0), day + timedelta(120): ("gap", 150)}


@pytest.mark.parametrize("amounts", [[], [5], [7] * 50])
def test_nothing_unusual(spark, amounts):
    assert revenue_unusual_days(*sales(spark, amounts)).collect() == []


def test_any_range_of_days_is_counted_from_sketches(spark):
    rng = random.Random(6)
    seen = [(rng.randrange(700), rng.choice(["", "a", "A"]), str(rng.randrange(3000))) for _ in range(12_000)]
    orders = spark.createDataFrame([(START + timedelta(days=d), n, e) for d, n, e in seen],
                                   "order_date timestamp, customer_name string, customer_email string")
    sketches = activity.store_customer_sketches(run_warehouse(spark, "test-active"), orders)
    day = START.date()
    spans = [(a, a + rng.choice([0, 1, 7, 8, 63, 400, 900])) for a in (rng.randrange(-20, 700) for _ in range(60))]
    ranges = spark.createDataFrame([(day + timedelta(a), day + timedelta(b)) for a, b in spans] + [(date(1960, 1, 1), date(1965, 1, 1))],
                                   "first date, last date")
    for row in activity.active_customers(sketches, ranges).collect():
        a, b = (row["first"] - day).days, (row["last"] - day).days
        exact = len({(n, e) for d, n, e in seen if a <= d <= b})
        assert abs(row["customers"] - exact) <= max(1, 0.05 * exact)
    pieces = activity.active_customers(sketches, ranges)
    assert pieces.count() == len(set(spans)) + 1


def test_lookups_by_either_key_skip_most_files(spark):
    rng = random.Random(7)
    # One product is on a quarter of all lines; some lines are repeated.
    rows = [(i // 3, 1 if rng.random() < 0.25 else rng.randrange(2, 400), "x") for i in range(20_000)]
    lines = spark.createDataFrame(rows + rows[:50], "orders_code long, product_code long, note string")
    stored = two_key_storage.store_by_two_keys(run_warehouse(spark, "test-two-keys"), lines)
    assert stored.exceptAll(lines).isEmpty() and lines.exceptAll(stored).isEmpty()
    files = two_key_storage.file_ranges(stored).collect()
    assert 32 <= len(files) <= 128 and sum(f["line_count"] for f in files) == len(rows) + 50
    for i, key in enumerate(("order", "product")):
        hits = sum(f[f"min_{key}"] <= row[i] <= f[f"max_{key}"] for row in rows[::20] for f in files)
        assert hits / len(rows[::20]) / len(files) <= 1 / 3


def test_new_and_retyped_fields(spark):
    # Made-up payloads of three loads.
    payloads = [("a", '{"code": 1, "customer": 5, "x": null}', 0), ("a", '{"code": 1, "customer": 5, "x": null}', 0),
                ("b", '{"code": 2, "Code": [1]}', 0), ("c", "{broken", 0), ("d", "[1]", 0),
                ("e", '{"code": "3", "x": {"y": 1}, "ok": true}', 1), ("f", '{"code": 4.5, "customer": "7"}', 2)]
    raw = spark.createDataFrame([(i, p, START + timedelta(days=d)) for i, p, d in payloads],
                                "_row_id string, _payload string, _emitted_at timestamp")
    day = START.date()
    assert sorted(((r[0] - day).days, *r[1:]) for r in field_changes(raw).collect()) == [
        (0, "Code", "array", 1, "new"), (0, "code", "number", 2, "new"), (0, "customer", "number", 1, "new"),
        (1, "code", "string", 1, "retyped"), (1, "ok", "boolean", 1, "new"), (1, "x", "object", 1, "new"),
        (2, "code", "number", 1, "known"), (2, "customer", "string", 1, "retyped")]
    orders = {r["_row_id"]: r for r in tolerant_orders(raw).collect()}
    assert orders["e"]["code"] == 3 and orders["f"]["customer"] == 7 and orders["c"]["code"] is None


def test_tolerant_landing_reads_usual_payloads_alike(spark, small):
    raw = spark.read.parquet(f"{small}/raw_tborders.parquet")
    assert tolerant_orders(raw).exceptAll(parsed_orders(raw)).isEmpty()
    assert parsed_orders(raw).where(F.col("code").isNotNull()).count() > 0
