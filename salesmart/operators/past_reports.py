"""The monthly revenue report as it stood after each past load of orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch, line_revenue, utc_date, whole_seconds
from ..schemas import MONEY, MONEY_SUM


def _held(keys: list[str], value: str) -> list[Column]:
    """From and until which load a value held; the last one's end is NULL."""
    in_order = Window.partitionBy(*keys).orderBy("load")
    return [*keys, F.col(value), F.col("load").alias("since"), F.lead("load").over(in_order).alias("until")]


def _as_changes(held: DataFrame, *values: str) -> DataFrame:
    """Values that hold for a span of loads as additions at its start and retractions after its end."""
    start = F.struct(F.col("since").alias("load"), *[F.col(v) for v in values])
    end = F.struct(F.col("until").alias("load"), *[(-F.col(v)).alias(v) for v in values])
    changes = held.select("month", F.explode(F.array(start, end)).alias("c")).select("month", "c.*").where("load is not null")
    return changes.groupBy("month", "load").agg(*[F.sum(v).alias(v) for v in values])


def revenue_as_reported(records: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Per load and month: orders and revenue as known then, and the change against the load before.

    ``records`` are all parsed order records; a load is the UTC date of their
    emission.  An order counts in its latest version so far, at the prices in
    force at the load's end.  Lines have no history.

    Orders and prices are kept as spans of loads in which they did not change,
    and the reports are running sums over the changes.  So the work follows the
    number of changes, not loads times orders.
    """
    load = utc_date("_emitted_at")
    loads = records.groupBy(load.alias("load")).agg(F.max("_emitted_at").alias("at"))
    calendar = loads.agg(F.sort_array(F.collect_list(F.struct("at", "load"))).alias("loads"))  # a row with an entry per day at most

    latest = F.max_by(F.struct("orderdate"), F.struct("_emitted_at", "_row_id"))["orderdate"]
    month = F.trunc(utc_date(whole_seconds(F.coalesce("orderdate", epoch()))), "month")
    versions = records.where("code is not null").groupBy("code", load.alias("load")).agg(latest.alias("orderdate")).withColumn("month", month)
    orders = versions.select(*_held(["code"], "month"))

    first_load = F.filter("loads", lambda entry: entry["at"] >= F.col("valid_from"))
    price = F.coalesce(F.col("salevalue"), F.lit(0)).cast(MONEY)
    seen = prices.join(F.broadcast(calendar)).select(
        F.col("code").alias("product_code"), F.get(first_load, F.lit(0))["load"].alias("load"), "valid_from", price.alias("price")
    ).where("load is not null").groupBy("product_code", "load").agg(F.max(F.struct("valid_from", "price"))["price"].alias("price"))
    priced = seen.select(*_held(["product_code"], "price"))

    per = lines.groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("quantity"))
    sold = (per.join(orders.withColumnRenamed("code", "orders_code"), "orders_code")
            .groupBy("product_code", "month", "since", "until").agg(F.sum("quantity").alias("quantity")))
    sold = sold.join(priced.select("product_code", "price", F.col("since").alias("p_since"), F.col("until").alias("p_until")), "product_code")
    revenue = sold.select(
        "month", F.greatest("since", "p_since").alias("since"), F.least("until", "p_until").alias("until"),
        line_revenue(price="price").cast(MONEY_SUM).alias("revenue")).where("until is null or since < until")
    counted = orders.join(per.select(F.col("orders_code").alias("code")), "code", "left_semi").withColumn("orders", F.lit(1).cast("bigint"))

    # From here on there is one row per load and month at most.
    changes = _as_changes(counted, "orders").join(_as_changes(revenue, "revenue"), ["month", "load"], "full")
    grid = counted.select("month").distinct().join(F.broadcast(calendar)).select("month", F.explode("loads.load").alias("load"))
    by_load = Window.partitionBy("month").orderBy("load")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(MONEY_SUM)
    reports = grid.join(changes, ["month", "load"], "left").select(
        "month", "load", F.sum("orders").over(so_far).alias("total_orders"),
        F.coalesce(F.sum("revenue").over(so_far), zero).cast(MONEY_SUM).alias("total_revenue"))
    known = F.when(F.col("total_orders") > 0, F.col("total_revenue"))
    return reports.withColumn("before", F.lag(known).over(by_load)).where("total_orders > 0").select(
        F.col("load").alias("load_date"), F.date_format("month", "yyyy-MM").alias("period"), "total_orders", "total_revenue",
        (F.col("total_revenue") - F.col("before")).cast(MONEY_SUM).alias("restated"))
