"""Orders that still have no line a week later, while orders and lines both stream in.

A line may come long before or after its order, so nothing expires.  Each batch
commits, as one partition of a stored table, the orders that it brought and the
codes that it brought lines for.  Put together, the partitions tell which orders
are without a line, so a report is withdrawn when a line comes after all.  A
batch needs nothing of what came before it, and one that runs again adds
nothing twice.  Orders are reported once they are a week older than the newest
order, so the age of a report depends on the data and not on the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.layers import Warehouse
from .batches import batch_table, commit_batch, run_to_end
from .line_stream import read_source_stream
from .raw_stream import checkpoint_path

WAIT = "168 hours"
ARRIVED = "orders_and_lines_arrived"


def _by_order(arrivals: DataFrame) -> DataFrame:
    """One row per order code: the order itself, if it is there, and whether a line is."""
    return arrivals.groupBy("order_code").agg(F.max("order").alias("order"), F.max("has_line").alias("has_line"))


def orders_without_lines_stream(wh: Warehouse, orders_landing: str, lines_landing: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Process all orders and lines that have arrived; returns the orders reported by then.

    Lines without an order or product do not count.  The stored table
    ``gold.orders_without_lines`` is replaced once the input is processed;
    :func:`reported_orders` tells the reports as of the last batch at any time.
    """
    batch_table(wh, ARRIVED, "order_code bigint, `order` struct<orderdate: timestamp, customer: bigint>, has_line boolean")
    orders = read_source_stream(wh.spark, orders_landing, files_per_batch, "tborders").where("code is not null")
    lines = read_source_stream(wh.spark, lines_landing, files_per_batch).where("orders is not null and product is not null")
    arrivals = orders.select(F.col("code").alias("order_code"), F.struct("orderdate", "customer").alias("order")).unionByName(
        lines.select(F.col("orders").alias("order_code"), F.lit(True).alias("has_line")), allowMissingColumns=True)

    run_to_end(lambda: arrivals.writeStream
               .foreachBatch(lambda batch, batch_id: commit_batch(wh, ARRIVED, batch_id, _by_order(batch)) and None)
               .option("checkpointLocation", checkpoint_path(wh, ARRIVED))
               .trigger(availableNow=True)
               .start())
    return wh.materialize(reported_orders(wh), "gold", "orders_without_lines", sort_by=["order_code"])


def reported_orders(wh: Warehouse) -> DataFrame:
    """``order_code``, ``customer`` and ``order_date`` of the orders reported as of the last committed batch."""
    arrived = wh.read("bronze", ARRIVED)
    newest = arrived.agg(F.max("order.orderdate").alias("newest"))  # one row
    waiting = _by_order(arrived).where("order is not null and has_line is null").select(
        "order_code", "order.customer", F.col("order.orderdate").alias("order_date"))
    late = F.col("order_date") < F.col("newest") - F.expr(f"interval {WAIT}")
    return waiting.join(F.broadcast(newest), late).select("order_code", "customer", "order_date")
