"""Price changes, past reports, expected orders and checked publication, on rows that the tests make."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators.expected_orders import PERIODS_AHEAD, expected_orders
from salesmart.operators.past_reports import revenue_as_reported
from salesmart.operators.price_changes import price_change_effect

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
LINES = "orders_code long, product_code long, quantity int"
PRICES = "code long, valid_from timestamp, salevalue decimal(18,2)"


def at(days: float) -> datetime:
    return START + timedelta(days=days)


def test_price_changes_against_plain_sums(spark):
    rng = random.Random(3)
    # Many orders fall exactly on the edges of the spans.
    orders = [(i, at(rng.choice([rng.randrange(200), rng.random() * 200]))) for i in range(1500)]
    lines = [(rng.randrange(1600), rng.choice([1, 1, 2, 3, 4]), rng.randint(-1, 9)) for _ in range(5000)]
    prices = [(p, at(d), None if v == 0 else Decimal(v)) for p in range(1, 7) for d in (0, 30, 60, 60.5, 100, 171, 190) for v in (rng.randrange(3),)]
    prices += [(1, at(60), Decimal(9)), (1, at(60), Decimal(4))]
    found = price_change_effect(spark.createDataFrame(orders, "code long, order_date timestamp"),
                                spark.createDataFrame(lines, LINES), spark.createDataFrame(prices, PRICES)).collect()
    times, expected = dict(orders), []
    sales = [(p, times[o], q) for o, p, q in lines if o in times]
    highest: dict = {}
    for p, since, v in prices:
        highest[p, since] = max(highest.get((p, since), 0), v or 0)
    for (p, since), new in highest.items():
        earlier = [key for key in highest if key[0] == p and key[1] < since]
        span = timedelta(days=28)
        if not earlier or highest[max(earlier)] == new or since - span < min(times.values()) or since + span > max(times.values()):
            continue
        before = [(q == p, n) for q, t, n in sales if since - span <= t < since]
        after = [(q == p, n) for q, t, n in sales if since <= t < since + span]
        own = [sum(n for mine, n in part if mine) for part in (before, after)]
        others = [sum(n for mine, n in part if not mine) for part in (before, after)]
        divisor = own[0] * others[1]
        expected.append((p, since, own[0], own[1], own[1] * others[0] / divisor if divisor else None))
    found = [(r["product_code"], r["valid_from"].astimezone(timezone.utc), r["units_before"], r["units_after"], r["effect"]) for r in found]
    assert len(found) > 5 and sorted(found) == sorted(expected)


def test_later_loads_restate_earlier_months(spark):
    # Order 1 moves from January to February in the second load; the price of product 7 rises before the third.
    records = [(1, at(3), "a", at(40)), (2, at(5), "b", at(40)), (2, at(5), "b", at(40)),
               (1, at(35), "c", at(50)), (None, None, "d", at(60))]
    known = spark.createDataFrame(records, "code long, orderdate timestamp, _row_id string, _emitted_at timestamp")
    lines = spark.createDataFrame([(1, 7, 2), (2, 7, 1), (2, 8, 5), (9, 7, 1)], LINES)
    prices = spark.createDataFrame([(7, at(0), Decimal(10)), (7, at(55), Decimal(15)), (8, at(90), Decimal(1))], PRICES)
    found = {(r["load_date"], r["period"]): tuple(r)[2:] for r in revenue_as_reported(known, lines, prices).collect()}
    loads = [date(2025, 1, 1) + timedelta(days=d) for d in (40, 50, 60)]
    assert found == {
        (loads[0], "2025-01"): (2, 30, None),
        (loads[1], "2025-01"): (1, 10, -20), (loads[1], "2025-02"): (1, 20, None),
        (loads[2], "2025-01"): (1, 15, 5), (loads[2], "2025-02"): (1, 30, 10)}


def made_up_histories(customers: int, leaving: float) -> list[tuple[int, float]]:
    """Order days of customers whose rates follow gamma(2, 4) a period of 46 days, and who leave at a constant rate."""
    rng, orders = np.random.default_rng(5), []
    for customer in range(customers):
        rate, day = rng.gamma(2, 1 / 4) / 46, rng.random() * 300
        end = day + rng.exponential(46 / leaving)
        while day < min(end, 1284):
            orders.append((customer, day))
            day += rng.exponential(1 / rate)
    return orders


def test_expected_orders_tell_leavers_from_others(spark):
    made = made_up_histories(3000, leaving=0.06)
    orders = spark.createDataFrame([(c, at(d)) for c, d in made] + [(None, at(1)), (-5, at(1))], "customer long, orderdate timestamp")
    customers = spark.range(3000).select(F.col("id").alias("code"))
    start, days = at(1100), 46 * PERIODS_AHEAD
    found = {r["customer_code"]: r for r in expected_orders(orders, customers, start, days).collect()}
    past: dict[int, list[float]] = {}
    for customer, day in made:
        if day < 1100:
            past.setdefault(customer, []).append(day)
    assert found.keys() == past.keys()
    error = sum(abs(r["expected_orders"] - r["actual_orders"]) for r in found.values())
    average = sum(abs(len(past[c]) / (1100 - past[c][0]) * days - r["actual_orders"]) for c, r in found.items())
    assert error < 0.75 * average
    total = sum(r["actual_orders"] for r in found.values())
    assert abs(sum(r["expected_orders"] for r in found.values()) - total) < 0.1 * total
    # What happens afterwards does not change the forecast.
    again = expected_orders(orders.where(F.col("orderdate") < F.lit(start)), customers, start, days).collect()
    assert {r["customer_code"]: r["expected_orders"] for r in again} == pytest.approx({c: r["expected_orders"] for c, r in found.items()})


def test_no_orders_give_no_forecast(spark):
    orders = spark.createDataFrame([], "customer long, orderdate timestamp")
    assert expected_orders(orders, spark.range(3).withColumnRenamed("id", "code"), START, 184).collect() == []
