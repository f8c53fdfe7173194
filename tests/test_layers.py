"""Layer storage: whole replacement, failed writes, names, sorting, stats."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.plans.layers import layer_name
from salesmart.plans.workspace import run_warehouse


def test_layer_name_rules():
    assert layer_name("  gold ") == "gold"
    assert layer_name("") == "silver"
    assert layer_name(None) == "silver"


def test_replace_whole_and_read_back(spark):
    wh = run_warehouse(spark, "test-replace")
    wh.materialize(spark.range(5), "scratch", "t", sort_by=["id"])
    second = wh.materialize(spark.range(3).union(spark.range(3)), " scratch ", "t", sort_by=["id"])
    assert sorted(r.id for r in second.collect()) == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize("keys", [(), ("id",)])
def test_row_ids_are_stored_compressed(spark, keys):
    """As text, a row id has 36 characters and 16 bytes of content."""
    wh, rows = run_warehouse(spark, "test-compression"), 20_000
    stored = wh.materialize(spark.range(rows).select("id", F.expr("uuid()").alias("_row_id")), "scratch", "ids", bucket_by=keys)
    sizes = 0
    for path in stored.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file://").removeprefix("file:")).metadata
        sizes += sum(meta.row_group(i).column(1).total_compressed_size for i in range(meta.num_row_groups))
    assert sizes < 28 * rows


def test_failed_write_keeps_previous_table(spark):
    wh = run_warehouse(spark, "test-failed-write")
    wh.materialize(spark.range(4), "scratch", "kept")
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception):
        wh.materialize(broken, "scratch", "kept")
    assert sorted(r.id for r in wh.read("scratch", "kept").collect()) == [0, 1, 2, 3]


def test_unknown_layer_or_table_is_an_error(spark):
    wh = run_warehouse(spark, "test-unknown")
    with pytest.raises(LookupError):
        wh.read("no_such_layer", "t")
    wh.materialize(spark.range(1), "scratch", "present")
    with pytest.raises(LookupError):
        wh.read("scratch", "absent")


def test_rows_sorted_within_each_file(spark):
    wh = run_warehouse(spark, "test-sorted")
    df = spark.range(0, 5000, numPartitions=4).select((F.col("id") * 7919 % 5000).alias("k"))
    wh.materialize(df, "scratch", "s", sort_by=["k"])
    files = glob.glob(f"{wh.location('scratch', 's').replace('file:', '')}/*.parquet")
    assert files
    for f in files:
        keys = [r.k for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)


def test_table_stats_in_name_order(spark):
    wh = run_warehouse(spark, "test-stats")
    wh.materialize(spark.range(2), "statlayer", "b")
    wh.materialize(spark.range(3), "statlayer", "a")
    got = [(r.name, r.engine, r.total_rows) for r in wh.table_stats("statlayer").collect()]
    assert got == [("a", "parquet", 3), ("b", "parquet", 2)]


def test_layout_change_between_warehouses_reregisters(spark):
    first = run_warehouse(spark, "test-layout-a")
    first.materialize(spark.range(20).withColumnRenamed("id", "k"), "layouts", "t", sort_by=["k"], bucket_by=["k"])
    second = run_warehouse(spark, "test-layout-b")
    plain = second.materialize(spark.range(5).withColumnRenamed("id", "k"), "layouts", "t", sort_by=["k"])
    assert sorted(r.k for r in plain.collect()) == [0, 1, 2, 3, 4]
    again = first.materialize(spark.range(7).withColumnRenamed("id", "k"), "layouts", "t", sort_by=["k"], bucket_by=["k"])
    assert again.count() == 7


def test_write_without_inputs_is_never_fresh(spark):
    wh = run_warehouse(spark, "test-fresh")
    wh.materialize(spark.range(3), "freshlayer", "src")
    inputs = [("freshlayer", "src")]
    wh.materialize(spark.range(2), "freshlayer", "t", inputs=inputs)
    assert wh.is_fresh("freshlayer", "t", inputs)
    wh.materialize(spark.range(5), "freshlayer", "t")
    assert not wh.is_fresh("freshlayer", "t", inputs)
