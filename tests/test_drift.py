"""Repairing stored orders, and orders whose lines never came."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from helpers import rows
from salesmart.plans.drift import repair_orders, synced_orders
from salesmart.plans.files import Files
from salesmart.plans.kept_tables import CHANGE
from salesmart.plans.workspace import run_warehouse
from salesmart.streaming.missing_lines import orders_without_lines_stream

DAY = datetime(2026, 1, 1, tzinfo=timezone.utc)


def orders(spark, codes, **changed):
    found = [(c, changed.get(f"c{c}", c % 7 or None), DAY + timedelta(hours=c % 50)) for c in codes]
    return spark.createDataFrame(found, "code long, customer long, orderdate timestamp")


def test_only_ranges_that_differ_are_repaired(spark):
    wh = run_warehouse(spark, "test-drift")
    stored = orders(spark, range(-150, 1000), c7=1)
    source = orders(spark, [*range(-150, 310), *range(312, 950), 2001], c555=3)  # changed, deleted, new
    expected = [(-100 + 100, 100, 100, 0, 0, 1), (300, 100, 98, 0, 2, 0), (500, 100, 100, 0, 0, 1),
                (900, 100, 50, 0, 50, 0), (2000, 0, 1, 1, 0, 0)]
    assert rows(repair_orders(wh, stored, source)) == sorted(expected, key=repr)
    assert rows(synced_orders(wh).read("synced_orders")) == rows(source)
    written = wh.read("bronze", "synced_orders").where(f"{CHANGE} = 2")
    assert written.count() == 1 + 2 + 1 + 50 + 1
    assert repair_orders(wh, stored, source).isEmpty() and repair_orders(wh, stored, stored).count() == 5


def test_first_repair_of_an_empty_source(spark):
    wh, none = run_warehouse(spark, "test-drift-empty"), orders(spark, [1]).limit(0)
    assert repair_orders(wh, none, none).isEmpty()
    assert rows(repair_orders(wh, none, orders(spark, [5]))) == [(0, 0, 1, 1, 0, 0)]


def test_orders_are_reported_and_taken_back(spark, tmp_path):
    wh = run_warehouse(spark, "test-missing-lines")
    places = [str(tmp_path / name) for name in ("orders", "lines")]

    def arrive(new_orders, new_lines):
        spark.createDataFrame([(c, None, DAY + timedelta(days=d)) for c, d in new_orders],
                              "code long, customer long, orderdate timestamp").write.mode("append").parquet(places[0])
        spark.createDataFrame([(p, o, 1, None) for p, o in new_lines],
                              "product long, orders long, quantity int, salesvalue decimal(18,2)").write.mode("append").parquet(places[1])
        return sorted(r["order_code"] for r in orders_without_lines_stream(wh, *places, files_per_batch=1).collect())

    assert arrive([(1, 0), (2, 0), (3, 1)], [(9, 2), (None, 1), (9, None), (9, 5)]) == []
    assert arrive([(4, 7)], []) == []
    assert arrive([(5, 0), (6, 8)], []) == [1]  # a line of 5 came first; 3 is exactly a week old
    assert arrive([(7, -30), (8, 9)], [(9, 8)]) == [1, 3, 7]
    assert arrive([], [(9, 1)]) == [3, 7]
    assert arrive([], []) == [3, 7]
    # Batches do not carry every order that ever came along with them.
    files = Files(spark)
    checkpoints = files.folders(f"{wh.root}/_streams")
    assert checkpoints and not any(files.exists(f"{folder}/state") for folder in checkpoints)
