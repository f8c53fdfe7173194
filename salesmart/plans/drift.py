"""Finding and repairing what cursor syncs cannot see: deletions, back-dated orders and silent changes.

For every range of order codes a digest is stored beside the orders.  The
source is summed up in the same way, in one pass, and only ranges whose digests
differ are looked at row by row.  What is written are the orders and digests
that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .kept_tables import KeptTables, differences
from .layers import Warehouse
from .workspace import Scratch

RANGE = 100
COLUMNS = ("code", "customer", "orderdate")
KEYS = {"synced_orders": ("code",), "synced_order_digests": ("range_start",)}


def synced_orders(wh: Warehouse) -> KeptTables:
    return KeptTables(wh, "bronze", KEYS)


def range_start() -> F.Column:
    """The largest multiple of ``RANGE`` that is not above the code."""
    return (F.col("code") - F.pmod("code", F.lit(RANGE))).alias("range_start")


def order_digests(orders: DataFrame) -> DataFrame:
    """Per range of codes: the number of its orders, and a digest that depends on all their values but not their order."""
    row = F.xxhash64("code", "customer", F.isnull("customer"), "orderdate", F.isnull("orderdate"))
    return orders.groupBy(range_start()).agg(F.count(F.lit(1)).alias("orders"), F.bit_xor(row).alias("digest"))


def repair_orders(wh: Warehouse, first: DataFrame, source: DataFrame) -> DataFrame:
    """Make the stored orders equal to ``source``; returns what differed, per range.

    ``first`` is stored before anything else if the warehouse has no orders
    yet.  Both have unique codes.  Ranges without a difference are neither
    listed nor written.
    """
    kept, scratch = synced_orders(wh), Scratch(wh.spark, "drift")
    if not kept.applied:
        first = scratch.store(first.select(*COLUMNS), "first")
        kept.write("synced_orders", differences(None, first, KEYS["synced_orders"]))
        kept.write("synced_order_digests", differences(None, order_digests(first), KEYS["synced_order_digests"]))
        kept.commit()

    source = source.select(*COLUMNS)
    digests = scratch.store(differences(
        kept.read("synced_order_digests"), order_digests(source), KEYS["synced_order_digests"]), "digests")
    span = digests.agg(F.min("range_start"), F.max("range_start")).first()

    def inside(orders: DataFrame) -> DataFrame:
        """The orders of differing ranges; the scan skips files and row groups below and above them."""
        near = orders.where(F.col("code").between(span[0] or 0, (span[1] or 0) + RANGE - 1))
        return near.withColumn("range_start", range_start()).join(digests, "range_start", "left_semi").select(*COLUMNS)

    changed = scratch.store(differences(inside(kept.read("synced_orders")), inside(source), KEYS["synced_orders"]), "orders")
    kept.write("synced_orders", changed)
    kept.write("synced_order_digests", digests)
    kept.commit()
    new, gone = F.col("before").isNull(), F.col("after").isNull()
    counts = changed.groupBy(range_start()).agg(
        F.count_if(new).alias("missing"), F.count_if(gone).alias("deleted"), F.count_if(~new & ~gone).alias("changed"))
    zero = F.lit(0).cast("long")
    return digests.join(counts, "range_start").select(
        "range_start", F.coalesce("before.orders", zero).alias("stored_orders"),
        F.coalesce("after.orders", zero).alias("source_orders"), "missing", "deleted", "changed")
