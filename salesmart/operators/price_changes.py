"""How a price change moved a product's sales, beside all other products in the same weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MONEY

_DAY = 86_400_000_000  # in microseconds


def units_before(sales: DataFrame, times: DataFrame, *keys: str) -> DataFrame:
    """``before``: the units sold earlier than each time ``at`` (microseconds), by ``keys``.

    Whole days come from a running sum over days, the rest from one within the
    day, so that no task sorts all sales of a product that sells very much.
    """
    rows = sales.select(*keys, "at", "units", F.lit(1).alias("sale")).unionByName(
        times.select(*keys, "at", F.lit(0).cast("bigint").alias("units"), F.lit(0).alias("sale")).distinct())
    rows = rows.withColumn("day", F.floor(F.col("at") / F.lit(_DAY)))
    days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "day").agg(F.sum("units").alias("units")).select(
        *keys, "day", F.coalesce(F.sum("units").over(days), F.lit(0)).alias("earlier"))
    # A time comes before the sales of the same moment.
    within = Window.partitionBy(*keys, "day").orderBy("at", "sale").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("today", F.sum("units").over(within)).where("sale = 0")
    return found.join(earlier, [*keys, "day"]).select(*keys, "at", (F.col("earlier") + F.col("today")).alias("before"))


def price_change_effect(orders: DataFrame, lines: DataFrame, prices: DataFrame, days: int = 28) -> DataFrame:
    """Each price change with the product's units in the ``days`` before and after it.

    ``effect`` is the factor by which they changed, over that of all other
    products; 1 means none.  Only changes with that much order history on both
    sides count.  A NULL price is 0; of several from the same time the highest
    counts.
    """
    span = days * _DAY
    price = F.max(F.coalesce(F.col("salevalue"), F.lit(0)).cast(MONEY))
    by_time = Window.partitionBy("product_code").orderBy("valid_from")
    history = prices.groupBy(F.col("code").alias("product_code"), "valid_from").agg(price.alias("new_price"))
    changes = (history.withColumn("old_price", F.lag("new_price").over(by_time)).where("old_price <> new_price")
               .withColumn("at", F.unix_micros("valid_from")))
    covered = orders.agg(F.unix_micros(F.min("order_date")).alias("from"), F.unix_micros(F.max("order_date")).alias("to"))
    changes = changes.join(F.broadcast(covered), (F.col("at") - span >= F.col("from")) & (F.col("at") + span <= F.col("to")))  # one row

    per = lines.groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("units"))
    sales = per.join(orders.select(F.col("code").alias("orders_code"), F.unix_micros("order_date").alias("at")), "orders_code").groupBy(
        "product_code", "at").agg(F.sum("units").alias("units"))
    marks = changes.select("product_code", F.explode(F.array(F.col("at") - span, "at", F.col("at") + span)).alias("at"))
    # Order times are whole seconds, so all products together have a row per second at most.
    of_product = units_before(sales, marks, "product_code")
    of_all = units_before(sales.groupBy("at").agg(F.sum("units").alias("units")), marks.select("at"))
    for name, shift in (("start", -span), ("middle", 0), ("end", span)):
        mark = F.col("at") - shift
        changes = (changes.join(of_product.select("product_code", mark.alias("at"), F.col("before").alias(f"own_{name}")), ["product_code", "at"])
                   .join(of_all.select(mark.alias("at"), F.col("before").alias(f"all_{name}")), "at"))
    units = {when: F.col(f"own_{to}") - F.col(f"own_{since}") for when, since, to in (("before", "start", "middle"), ("after", "middle", "end"))}
    others = {"before": F.col("all_middle") - F.col("all_start") - units["before"], "after": F.col("all_end") - F.col("all_middle") - units["after"]}
    effect = F.try_divide(units["after"].cast("double") * others["before"], units["before"].cast("double") * others["after"])
    return changes.select("product_code", "valid_from", "old_price", "new_price", units["before"].alias("units_before"),
                          units["after"].alias("units_after"), effect.alias("effect"))
