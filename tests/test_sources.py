"""Source snapshots: every row as it stands, whatever the number of reads."""

from __future__ import annotations

from salesmart.sources import read_jdbc_source, read_source


def test_parquet_snapshot_is_unchanged(spark, odd):
    df = read_source(spark, odd, "tborderdetail")
    again = spark.read.parquet(f"{odd}/tborderdetail.parquet").repartition(7)
    assert df.columns == ["product", "orders", "quantity", "salesvalue"]
    assert df.exceptAll(again).count() == 0 and again.exceptAll(df).count() == 0


def test_partitioned_jdbc_read_returns_every_row(spark, odd):
    # An embedded in-memory database inside the Spark JVM (no server, no port).
    url = "jdbc:derby:memory:salesmart_sources;create=true"
    orders = read_source(spark, odd, "tborders").select("code", "customer")
    orders.write.format("jdbc").option("url", url).option("dbtable", "tborders").mode("overwrite").save()
    lo, hi = 100, 5000  # narrower than the key range: outer strides still hold the rest
    four = read_jdbc_source(spark, url, "tborders", partition_column="code", lower_bound=lo,
                            upper_bound=hi, num_partitions=4)
    assert four.rdd.getNumPartitions() == 4
    one = read_jdbc_source(spark, url, "tborders")
    assert four.exceptAll(orders).count() == 0 and orders.exceptAll(four).count() == 0
    assert one.count() == orders.count()
