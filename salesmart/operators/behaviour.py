"""How customers come back, and what orders were worth when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import line_revenue, share_pct, utc_date
from ..schemas import MONEY_SUM


def customer_cohort_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of a first order: how many of its customers ordered in each later month.

    A customer is a name and email.  Only orders with lines count.  Months in
    which nobody came back are listed too, up to the latest month with orders.
    """
    with_lines = lines.select(F.col("orders_code").alias("code")).distinct()
    month = F.trunc(utc_date("order_date"), "month")
    active = orders.join(with_lines, "code", "left_semi").select(
        "customer_name", "customer_email", month.alias("order_month")).distinct()
    first = active.groupBy("customer_name", "customer_email").agg(
        F.min("order_month").alias("cohort_month"), F.collect_set("order_month").alias("months"))
    counts = (first.select("cohort_month", F.explode("months").alias("order_month"))
              .groupBy("cohort_month", "order_month").agg(F.count("*").alias("active_customers")))
    # From here on there is one row per pair of months at most.
    sizes = counts.where("cohort_month = order_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    latest = counts.agg(F.max("order_month").alias("latest"))
    grid = sizes.join(F.broadcast(latest)).select(
        "cohort_month", "cohort_customers",
        F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("order_month"))
    found = grid.join(counts, ["cohort_month", "order_month"], "left")
    returned = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return found.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"), F.date_format("order_month", "yyyy-MM").alias("order_month"),
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"), "cohort_customers",
        returned.alias("active_customers"), share_pct(returned, "cohort_customers").alias("retention_pct"))


def revenue_at_sale_price(orders: DataFrame, lines: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month: revenue at the list prices valid when each order was placed, and at current ones.

    A price holds from ``valid_from`` until the product's next one; of several
    from the same time the highest counts, and a NULL price is 0.  Lines of a
    product that had no price yet add nothing and are counted.  Lines are
    summed per order and product before they meet a price, and a product's
    few prices travel together, so its lines need not.
    """
    price = F.coalesce(F.col("salevalue"), F.lit(0)).cast("decimal(18,2)")
    history = (prices.groupBy("code", "valid_from").agg(F.max(price).alias("price")).groupBy("code")
               .agg(F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias("prices")))
    current = products.select("code", F.col("sale_value").alias("now"))
    per = lines.groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
    sold = (per.join(orders.select(F.col("code").alias("orders_code"), "order_date"), "orders_code")
            .join(history.withColumnRenamed("code", "product_code"), "product_code", "left")
            .join(current.withColumnRenamed("code", "product_code"), "product_code", "left"))
    started = F.filter("prices", lambda p: p["valid_from"] <= F.col("order_date"))
    sold = sold.withColumn("then", F.try_element_at(started, F.lit(-1))["price"])
    zero = F.lit(0).cast(MONEY_SUM)
    monthly = sold.groupBy(F.date_format(F.trunc(utc_date("order_date"), "month"), "yyyy-MM").alias("period")).agg(
        F.coalesce(F.sum(line_revenue(price="then")), zero).cast(MONEY_SUM).alias("sale_price_revenue"),
        F.coalesce(F.sum(line_revenue(price="now")), zero).cast(MONEY_SUM).alias("current_price_revenue"),
        F.sum(F.when(F.col("then").isNull(), F.col("lines")).otherwise(0)).alias("unpriced_lines"))
    return monthly.select(
        "period", "sale_price_revenue", "current_price_revenue",
        (F.col("current_price_revenue") - F.col("sale_price_revenue")).cast(MONEY_SUM).alias("restated"), "unpriced_lines")
