"""Counts and heavy hitters for very large line tables.

Repeated keys are removed first, with map-side combining, which leaves at most
one row per order or product.  A plain count of those rows is exact and costs
less than a sketch of them.

Heavy products are found from exact per-product sums: the per-product
aggregate combines map-side and its output is bounded by the product
dimension, so exact counts cost no more than a sketch would, and they meet
any error bound.  Only the grand total N (one number) goes through the
driver, to set the listing threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import period_text, utc_date

# List a product when its share of units is at least this fraction of all
# units.  Exact sums make any threshold between 0.5% and 1% meet the bounds;
# the midpoint leaves room on both sides.
HEAVY_SHARE = 0.0075


def approx_distinct_orders_by_period(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per UTC month with orders that have lines: estimated distinct orders."""
    with_lines = lines.select(F.col("orders_code")).distinct()
    o = orders.join(with_lines, orders["code"] == with_lines["orders_code"], "left_semi")
    day = utc_date("order_date")
    m = o.select(F.year(day).alias("year"), F.month(day).alias("month"), "code")
    g = m.groupBy("year", "month").agg(F.count(F.lit(1)).alias("approx_orders"))
    return g.select(
        "year", "month", period_text("year", "month").alias("period"),
        F.col("approx_orders").cast("bigint"),
    )


def approx_products_sold_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category description: estimated distinct products sold."""
    sold = lines.select(F.col("product_code")).distinct()
    p = products.select("code", "category_description")
    j = sold.join(p, sold["product_code"] == p["code"], "inner")
    g = j.groupBy("category_description").agg(
        F.count(F.lit(1)).alias("approx_products_sold")
    )
    return g.select("category_description", F.col("approx_products_sold").cast("bigint"))


def heavy_products(lines: DataFrame, products: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products carrying at least ``share`` of all units sold (known products).

    Returns ``product_code, est_quantity``; the estimate is the exact sum.
    """
    known = products.select(F.col("code")).distinct()
    per_product = lines.groupBy("product_code").agg(F.sum("quantity").alias("_q"))
    j = per_product.join(known, per_product["product_code"] == known["code"], "left_semi")
    total = j.agg(F.sum("_q").alias("n")).first()["n"] or 0
    threshold = F.lit(share) * F.lit(float(total))
    return j.where(F.col("_q").cast("double") >= threshold).select(
        "product_code", F.col("_q").cast("bigint").alias("est_quantity")
    )
