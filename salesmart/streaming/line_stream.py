"""Streaming jobs over order lines arriving as files.

* ``enrich_lines_stream`` - cleans arriving lines and attaches the product's
  description and list price with a stream-static left join against the
  stored silver products; the file sink appends to the silver order lines
  exactly once across restarts.
* ``monthly_revenue_stream`` - keeps distinct orders and revenue per month
  current.  Structured Streaming has no distinct-count aggregation, and a
  replayed batch must not count twice, so each batch commits its revenue per
  order as one partition.  An order that several batches bring is summed up
  before orders are counted, which keeps the distinct count exact.  Orders
  meet their months once a run and not in every batch.
* ``order_summary_stream`` - keeps the order summary current while orders and
  lines both arrive, in any order.  Every batch commits what it adds to the
  totals of its orders as one partition, so a replayed batch adds nothing
  twice.  Totals are additive, so no batch needs what came before it: its cost
  does not depend on how many orders the stream has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import line_revenue, period_text, utc_date
from ..operators.gold import summarize_orders
from ..operators.silver import silver_order_details, silver_orders
from ..plans.layers import COMPRESSION, Warehouse
from ..schemas import MONEY_SUM, SOURCE_SCHEMAS, nullable
from .batches import batch_table, commit_batch, run_to_end
from .raw_stream import checkpoint_path


def read_source_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                       source: str = "tborderdetail") -> DataFrame:
    reader = spark.readStream.schema(nullable(SOURCE_SCHEMAS[source]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def _as_bronze(lines: DataFrame) -> DataFrame:
    now = F.current_timestamp()
    return lines.withColumn("_emitted_at", now).withColumn("_normalized_at", now)


def _shuffled(products: DataFrame) -> DataFrame:
    """Products for a join that shuffles them: a broadcast would take them through the driver in every batch."""
    return products.hint("merge")


def enrich_lines_stream(wh: Warehouse, landing: str, products: DataFrame,
                        name: str = "silver_order_details",
                        files_per_batch: int | None = None) -> DataFrame:
    """Append cleaned, enriched lines to ``silver.<name>``; returns the table.

    The table is the file sink's folder: reads go through the sink's commit
    log, so a batch interrupted mid-write is never visible.
    """
    out = f"{wh.root}/silver/{name}_stream"
    lines = _as_bronze(read_source_stream(wh.spark, landing, files_per_batch))
    enriched = silver_order_details(lines, _shuffled(products))
    run_to_end(lambda: enriched.writeStream.format("parquet")
               .option("path", out)
               .option("compression", COMPRESSION)
               .option("checkpointLocation", checkpoint_path(wh, name))
               .trigger(availableNow=True)
               .start())
    return wh.register("silver", name, out)


def monthly_revenue_stream(wh: Warehouse, landing: str, orders: DataFrame, products: DataFrame,
                           name: str = "monthly_revenue", files_per_batch: int | None = None) -> DataFrame:
    """Monthly distinct orders and revenue over all lines processed so far.

    ``gold.<name>`` is published once the lines that have arrived are
    processed; :func:`monthly_revenue` tells the months as of the last
    committed batch at any time.
    """
    added = f"{name}_added"
    batch_table(wh, added, "code bigint, revenue decimal(38,2)")

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = silver_order_details(_as_bronze(batch), _shuffled(products))
        commit_batch(wh, added, batch_id, clean.groupBy(F.col("orders_code").alias("code")).agg(
            F.sum(line_revenue()).cast(MONEY_SUM).alias("revenue")))

    lines = read_source_stream(wh.spark, landing, files_per_batch)
    run_to_end(lambda: lines.writeStream.foreachBatch(process)
               .option("checkpointLocation", checkpoint_path(wh, added))
               .trigger(availableNow=True)
               .start())
    return wh.materialize(monthly_revenue(wh, orders, name), "gold", name, sort_by=["year", "month"])


def monthly_revenue(wh: Warehouse, orders: DataFrame, name: str = "monthly_revenue") -> DataFrame:
    """The months as of the last committed batch: all that the batches added to each order, by the order's month."""
    revenue = wh.read("bronze", f"{name}_added").groupBy("code").agg(F.sum("revenue").alias("revenue"))
    day = utc_date("order_date")
    per_order = (orders.select("code", F.year(day).alias("year"), F.month(day).alias("month")).join(revenue, "code")
                 .groupBy("code", "year", "month").agg(F.sum("revenue").alias("revenue")))
    return per_order.groupBy("year", "month").agg(
        F.count("*").alias("total_orders"), F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    ).select("year", "month", period_text("year", "month").alias("period"), "total_orders", "total_revenue")


_ADDED_DDL = ("code bigint, orders array<struct<order_date: timestamp, customer_name: string, customer_email: string>>, "
              "_items bigint, _revenue decimal(38,2)")


def order_summary_stream(wh: Warehouse, orders_landing: str, lines_landing: str, customers: DataFrame,
                         products: DataFrame, name: str = "order_summary",
                         files_per_batch: int | None = None) -> DataFrame:
    """Order summary over all orders and lines that have arrived so far.

    An order appears once it and one of its lines are there.  Nothing expires,
    so a line may come any time before or after its order.
    """
    added = f"{name}_added"
    batch_table(wh, added, _ADDED_DDL)
    orders = silver_orders(_as_bronze(read_source_stream(wh.spark, orders_landing, files_per_batch, "tborders")), customers)
    lines = silver_order_details(_as_bronze(read_source_stream(wh.spark, lines_landing, files_per_batch)), products)
    arrivals = orders.select("code", F.struct("order_date", "customer_name", "customer_email").alias("order")).unionByName(
        lines.select(F.col("orders_code").alias("code"), "quantity", line_revenue().alias("revenue")),
        allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(wh, added, batch_id, batch.groupBy("code").agg(
            F.collect_list("order").alias("orders"), F.sum("quantity").alias("_items"),
            F.sum("revenue").cast(MONEY_SUM).alias("_revenue")))

    run_to_end(lambda: arrivals.writeStream.foreachBatch(process)
               .option("checkpointLocation", checkpoint_path(wh, added))
               .trigger(availableNow=True)
               .start())
    return stored_order_summary(wh, name)


def stored_order_summary(wh: Warehouse, name: str = "order_summary") -> DataFrame:
    """The summary as of the last committed batch: all that the batches added to each order."""
    totals = wh.read("bronze", f"{name}_added").groupBy("code").agg(
        F.flatten(F.collect_list("orders")).alias("orders"), F.sum("_items").alias("_items"),
        F.sum("_revenue").cast(MONEY_SUM).alias("_revenue"),
    ).where(F.col("_items").isNotNull())
    return summarize_orders(totals.select("code", F.inline("orders"), "_items", "_revenue"))
