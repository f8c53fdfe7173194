"""What is bought together, and how much of each category will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date


LINES_PER_TASK = 500_000


def products_bought_together(lines: DataFrame, products: DataFrame, companions: int = 5) -> DataFrame:
    """For each product, the products that share most orders with it, and their lift.

    An order's distinct products are its basket.  Lines are shuffled once, on
    their order, which serves the removal of repeats and the pairing alike.
    There are as many partitions as the number of lines asks for, so that a task
    holds no more pairs when there are more lines.
    Each pair is counted once and then read from both sides.  Of a product with
    very many companions, every task passes on its best few only.
    """
    known = products.select(F.col("code").alias("product_code")).distinct()
    # A given number is kept; otherwise small partitions are merged into one for each core.
    partitions = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    baskets = (lines.select("orders_code", "product_code").join(known, "product_code", "left_semi")
               .repartition(partitions, "orders_code").distinct())
    others = baskets.select("orders_code", F.col("product_code").alias("companion_code"))
    pairs = (baskets.join(others, "orders_code").where("product_code < companion_code")
             .groupBy("product_code", "companion_code").agg(F.count("*").alias("shared_orders")))
    both = pairs.select(F.explode(F.array(
        F.struct("product_code", "companion_code", "shared_orders"),
        F.struct(F.col("companion_code").alias("product_code"), F.col("product_code").alias("companion_code"), "shared_orders"),
    )).alias("p")).select("p.*")
    best = Window.partitionBy("product_code").orderBy(F.desc("shared_orders"), "companion_code")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    held = baskets.groupBy("product_code").agg(F.count("*").alias("held"))
    everything = baskets.agg(F.count_distinct("orders_code").alias("baskets"))
    rated = (top.join(held, "product_code")
             .join(held.select(F.col("product_code").alias("companion_code"), F.col("held").alias("companion_held")), "companion_code")
             .join(F.broadcast(everything)))  # a single row
    return rated.select(
        "product_code", "rank", "companion_code", "shared_orders",
        (F.col("shared_orders").cast("double") * F.col("baskets").cast("double")
         / (F.col("held").cast("double") * F.col("companion_held").cast("double"))).alias("lift"))


def category_demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each category in the latest three months, beside their forecast from earlier months only.

    The forecast is the median of the twelve months before, with 0 for a month
    without lines: one bulk order does not move it.  Categories without lines
    before the three months have none.
    """
    per = lines.groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("quantity"))
    month = F.trunc(utc_date("order_date"), "month")
    units = (per.join(orders.select(F.col("code").alias("orders_code"), month.alias("month")), "orders_code")
             .groupBy("product_code", "month").agg(F.sum("quantity").alias("quantity"))
             .join(products.select(F.col("code").alias("product_code"), "category_description"), "product_code")
             .groupBy("category_description", "month").agg(F.sum("quantity").alias("units")))
    # From here on there is one row per category and month at most.
    latest = units.agg(F.max("month").alias("latest"))
    known = (units.groupBy("category_description").agg(F.min("month").alias("first")).join(F.broadcast(latest))
             .where(F.col("first") < F.add_months("latest", -2)))
    span = F.sequence(F.add_months("latest", -14), F.col("latest"), F.expr("interval 1 month"))
    grid = known.select("category_description", "latest", F.explode(span).alias("month")).join(
        units, ["category_description", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    held_back = F.col("month") >= F.add_months("latest", -2)
    forecast = grid.where(~held_back).groupBy("category_description").agg(F.median("units").alias("forecast_units"))
    return grid.where(held_back).join(forecast, "category_description").select(
        "category_description", F.date_format("month", "yyyy-MM").alias("period"),
        F.col("units").cast("bigint").alias("actual_units"), "forecast_units")
