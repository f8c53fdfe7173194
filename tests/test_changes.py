"""Marts kept up by changes, and what erasing customers leaves behind."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows
from salesmart import jobs
from salesmart.operators.gold import GOLD_BUILDERS
from salesmart.operators.lazy import LazyTables
from salesmart.operators.quality import ChecksFailed
from salesmart.operators.silver import build_silver
from salesmart.plans.erasure import ErasureIncomplete, erase_customers
from salesmart.plans.kept_tables import CHANGE, KeptTables, differences
from salesmart.plans.layers import Warehouse
from salesmart.plans.mart_changes import apply_changes, kept_marts, order_changes
from salesmart.plans.workspace import run_warehouse
from salesmart.sources.snapshot import read_sources


def bronze_of(sources):
    return LazyTables({name: (lambda t, d=df: jobs.bronze_view(d)) for name, df in sources.items()})


def check_marts(wh, silver):
    for name, build in GOLD_BUILDERS.items():
        expected = build(silver)
        found = kept_marts(wh).read(name.replace("gold_", "kept_"))
        assert found.columns == expected.columns and dict(found.dtypes) == dict(expected.dtypes)
        assert rows(found) == rows(expected), name


@pytest.mark.parametrize("data", ["small", "odd"])
def test_marts_follow_changes(spark, request, data):
    now = read_sources(spark, request.getfixturevalue(data))
    # Before: orders and lines missing, moved or not yet deleted, other customers, names and prices.
    code = F.col("code")
    orders = now["tborders"].where(code % 50 != 1).withColumn(
        "customer", F.when(code % 50 == 2, F.col("customer") + 1).otherwise(F.col("customer"))).withColumn(
        "orderdate", F.when(code % 50 == 3, F.col("orderdate") - F.expr("interval 70 days")).otherwise(F.col("orderdate")))
    deleted = now["tborders"].where(code % 50 == 4).withColumn("code", -code)
    lines = now["tborderdetail"]
    earlier = {
        **now, "tborders": orders.unionByName(deleted),
        "tborderdetail": lines.where("orders % 40 != 1 or orders is null").unionByName(
            lines.where("orders % 50 = 4").withColumn("orders", -F.col("orders"))).unionByName(lines.where("orders % 50 = 7")),
        "tbproducts": now["tbproducts"].where(code % 30 != 1).withColumn(
            "salevalue", F.when(code % 30 == 2, F.lit(Decimal("7.50"))).otherwise(F.col("salevalue"))),
        "tbcustomers": now["tbcustomers"].withColumn("Name", F.when(code % 30 == 3, "Earlier name").otherwise(F.col("Name")))}
    wh = run_warehouse(spark, "test-changes")
    changes = []
    for sources in (earlier, now, now):
        bronze = bronze_of(sources)
        silver = build_silver(bronze)
        changes.append(order_changes(apply_changes(wh, silver, bronze["tborderdetail"])).collect())
        check_marts(wh, silver)
    assert {r["change"] for r in changes[0]} == {"insert"}
    assert {r["change"] for r in changes[1]} == {"insert", "delete", "update"} and changes[2] == []


def test_only_changed_rows_are_written(spark, small):
    now = read_sources(spark, small)
    day = F.col("orderdate").cast("date")
    last = now["tborders"].agg(F.max("orderdate").cast("date")).first()[0]
    wh = run_warehouse(spark, "test-few-changes")
    for sources in ({**now, "tborders": now["tborders"].where(day < F.lit(last))}, now):
        bronze = bronze_of(sources)
        changed = apply_changes(wh, build_silver(bronze), bronze["tborderdetail"])
    codes = {r["order_code"] for r in changed.collect()}

    def written(name):
        return wh.read("gold", name).where(F.col(CHANGE) == 2)

    assert codes and {r["order_code"] for r in written("kept_order_summary").collect()} == codes
    assert [r["period"] for r in written("kept_sales_by_period").collect()] == [last.strftime("%Y-%m")]
    assert not (Path(wh.location("gold", "kept_products").removeprefix("file:")) / f"{CHANGE}=2").exists()
    assert 2 not in {r[CHANGE] for r in wh.read("gold", "kept_sales_by_product").select(CHANGE).distinct().collect()}


def test_uncommitted_changes_are_not_seen(spark):
    kept = KeptTables(run_warehouse(spark, "test-kept"), "gold", {"t": ("k",)})

    def stage(kept, text):
        now = spark.createDataFrame([(i, c) for i, c in enumerate(text) if c != "-"], "k int, v string")
        kept.write("t", differences(kept.read("t"), now, ("k",)))

    for text in ("abc", "abd", "a-de", "-bde"):
        stage(kept, text[::-1])  # a run that stops before its commit
        kept = KeptTables(kept.wh, "gold", kept.keys)
        stage(kept, text)
        kept.commit()
        assert sorted(map(tuple, kept.read("t").collect())) == [(i, c) for i, c in enumerate(text) if c != "-"]


def stored_text(root: str) -> str:
    """All text of every stored file."""
    return "\n".join(str(pq.read_table(path, partitioning=None).to_pydict()) for path in Path(root).rglob("*.parquet"))


def test_no_stored_file_keeps_an_erased_customer(spark, tmp_path):
    # Made-up people: two share name and email, and only the first still orders.
    people = [(1, "Ada Keeps", "Road 1", "111", "ada@example.com"), (2, "Ada Keeps", "Lane 2222", "222 222", "ada@example.com"),
              (3, "Bob Leaves", "Way 3333", "333-333", "bob@example.com"), (4, None, None, None, None)]
    orders = [(10, 1, "2026-05-01 00:00:00"), (11, 3, "2025-12-31 23:59:59"), (12, 2, "2024-01-01 00:00:00"), (13, None, "2026-06-01 00:00:00")]
    source = {
        "tbcustomers": spark.createDataFrame(people, "code long, Name string, Address string, Phone string, Email string")
        .withColumn("BirthDate", F.lit("1980-01-02 12:00:00").cast("timestamp_ntz")),
        "tborders": spark.createDataFrame(orders, "code long, customer long, at string").selectExpr(
            "code", "customer", "cast(at || '+00:00' as timestamp) as orderdate"),
        "tborderdetail": spark.createDataFrame([(5, c, 2, None) for c in (10, 11, 12, 13)],
                                               "product long, orders long, quantity int, salesvalue decimal(18,2)"),
        "tbproducts": spark.createDataFrame([(5, "Pen", Decimal("1.50"), 1, 6)],
                                            "code long, description string, salevalue decimal(18,2), active int, category long"),
        "tbcategories": spark.createDataFrame([(6, "Desk")], "code long, description string")}
    for name, table in source.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.customer_erasure(spark, str(tmp_path))
    kept = {r["code"]: tuple(r)[1:] for r in found.collect()}
    assert kept[1][:4] == people[0][1:] and kept[1][5] is False
    assert all(kept[c] == ("", "", "", "", None, True) for c in (2, 3, 4))
    # The result also reads the stored list of erased codes, which lies elsewhere.
    file = next(f for f in found.inputFiles() if "/silver/" in f)
    root = file.removeprefix("file://").removeprefix("file:").split("/silver/")[0]
    stored = stored_text(root)
    assert "Ada Keeps" in stored and "Desk" in stored
    for secret in ("Bob", "bob@", "333-333", "Way 3333", "Lane 2222", "222 222"):
        assert secret not in stored, secret
    customers = spark.read.parquet(*(str(p) for p in Path(root, "gold", "gold_sales_by_customer").iterdir()))
    assert {(r["customer_name"], r["total_orders"]) for r in customers.collect()} == {("Ada Keeps", 1), ("", 3)}


def test_versions_of_earlier_runs_are_named(spark, small, tmp_path):
    """Only what a run wrote itself is deleted."""
    wh = Warehouse.open(spark, str(tmp_path / "root"), prefix="test_erasure_")
    jobs.SY.land_sources(wh, {n: df for n, df in read_sources(spark, small).items()}, jobs.EMITTED_AT, jobs.NORMALIZED_AT)
    jobs.P.refresh_silver(wh)
    jobs.P.refresh_gold(wh)
    later = Warehouse.open(spark, wh.root, prefix="test_erasure_")
    with pytest.raises(ErasureIncomplete) as raised:
        erase_customers(later, wh.read("bronze", "tbcustomers").where("code % 2 = 0").select("code"))
    assert len(raised.value.folders) == 6 and all(Path(f.removeprefix("file:")).exists() for f in raised.value.folders)
    names = later.read("silver", "silver_customers").where("code % 2 = 0 and name <> ''")
    assert names.isEmpty()


def test_stages_run_alone_on_stored_tables(spark, small, tmp_path, monkeypatch):
    wh = Warehouse.open(spark, str(tmp_path / "root"), prefix="test_stages_")
    monkeypatch.setattr(jobs, "run_warehouse", lambda *_: wh)
    jobs.gold_refresh(spark, small)
    monkeypatch.setattr(jobs, "works_on_stored", lambda _: True)

    def places():
        return {(layer, name): wh.location(layer, name) for layer in ("bronze", "silver", "gold") for name in wh.table_names(layer)}

    nowhere, before = str(tmp_path / "none"), places()
    for job, layer in ((jobs.silver_refresh, "silver"), (jobs.gold_refresh, "gold")):
        assert job(spark, nowhere).count() == 5
        now = places()
        assert {key[0] for key in now if now[key] != before[key]} == {layer}
        before = now
    try:
        report = jobs.check_layers(spark, nowhere)
    except ChecksFailed as failed:
        report = failed.report
    assert report.count() == 48 and places() == before
