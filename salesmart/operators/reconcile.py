"""Reconciliations: where recorded values and mart totals disagree.

Revenue in the marts is quantity times the current list price, while each
order line also carries the value recorded at sale time.  These jobs set the
two side by side, and compare the marts with each other, so a price change or
a line lost by an inner join becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import line_revenue
from ..schemas import MONEY_SUM


def line_value_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order with lines: recorded total, list-price total and difference.

    Lines are summed per order before the join (map-side combined), then
    inner-joined to the orders so lines of unknown orders drop out.
    """
    per_order = lines.groupBy("orders_code").agg(
        F.sum("line_total").alias("_recorded"),
        F.sum(line_revenue()).alias("_list"),
    )
    o = orders.select(F.col("code"))
    j = o.join(per_order, o["code"] == per_order["orders_code"], "inner")
    g = j.groupBy(F.col("code").alias("order_code")).agg(
        F.sum("_recorded").cast(MONEY_SUM).alias("recorded_total"),
        F.sum("_list").cast(MONEY_SUM).alias("list_total"),
    )
    return g.select(
        "order_code", "recorded_total", "list_total",
        (F.col("list_total") - F.col("recorded_total")).cast(MONEY_SUM).alias("difference"),
    )


def mart_revenue_reconciliation(marts: dict[str, DataFrame]) -> DataFrame:
    """Total revenue of each mart: ``mart, total_revenue``."""
    parts = [
        df.agg(F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")).select(
            F.lit(name).alias("mart"), "total_revenue"
        )
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_value_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: recorded line values against revenue at list price.

    The lines of gold_sales_by_product (known products, lines of unknown
    orders included): ``recorded_total`` = exact sum of ``line_total``,
    ``list_total`` = exact sum of quantity times the current list price,
    ``difference`` = list minus recorded.  A large difference marks a product
    whose price change restates its history in the marts.  Lines are summed
    per product before the join, so the hot product costs one partial row
    per task.
    """
    per_product = lines.groupBy("product_code").agg(
        F.sum("line_total").alias("_recorded"),
        F.sum("quantity").alias("_quantity"),
    )
    p = products.select("code", "sale_value")
    j = per_product.join(p, per_product["product_code"] == p["code"], "inner")
    g = j.groupBy("product_code").agg(
        F.sum("_recorded").cast(MONEY_SUM).alias("recorded_total"),
        F.sum(line_revenue("_quantity")).cast(MONEY_SUM).alias("list_total"),
    )
    return g.select(
        "product_code", "recorded_total", "list_total",
        (F.col("list_total") - F.col("recorded_total")).cast(MONEY_SUM).alias("difference"),
    )
