"""Gold: the five sales marts.

Revenue is always the exact decimal sum of ``quantity * sale_value``, where
``sale_value`` is the product's current list price; order marts take it from
the silver line, product marts from the product.  The recorded ``line_total`` never enters a mart.

Plan shape.  The order lines are by far the largest input, so every mart first
sums lines per join key (per order, or per product) in a partially
aggregated hash aggregate: map-side combining shrinks the lines before any
shuffle, and a hot key (one product on a tenth of all lines, one customer
with many orders) costs one partial row per task instead of a skewed
partition.  The small per-key result is then inner-joined to its dimension
and grouped by the mart's own columns.  Because the join key is part of the
final grouping, the join's hash partitioning is reused and the final
aggregate adds no further exchange.  Distinct counts stay distinct counts,
so the marts are exact even if a key were repeated.

The two windows (grand total per category, previous month) run over the
aggregated rows only: one row per category description or per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import growth_pct, line_revenue, period_text, ratio, share_pct, utc_date
from ..schemas import MONEY_SUM
from .lazy import LazyTables


def _lines_per_order(lines: DataFrame) -> DataFrame:
    """Quantity and exact revenue per order code (lines of one order summed)."""
    return lines.groupBy(F.col("orders_code")).agg(
        F.sum("quantity").alias("_items"),
        F.sum(line_revenue()).alias("_revenue"),
    )


def _orders_with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = _lines_per_order(lines)
    return orders.join(per_order, orders["code"] == per_order["orders_code"], "inner")


def gold_order_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return summarize_orders(_orders_with_totals(orders, lines))


def summarize_orders(orders: DataFrame) -> DataFrame:
    """The order summary of orders that carry their lines' ``_items`` and ``_revenue``."""
    g = orders.groupBy(
        F.col("code").alias("order_code"), "order_date", "customer_name", "customer_email"
    ).agg(
        F.sum("_items").cast("bigint").alias("total_items"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
    )
    return g.select(
        "order_code", "order_date", "customer_name", "customer_email", "total_items",
        "total_revenue", ratio("total_revenue", "total_items").alias("avg_item_value"),
    )


def _lines_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("product_code")).agg(
        F.count_distinct("orders_code").alias("_orders"),
        F.sum("quantity").alias("_quantity"),
    )


def gold_sales_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _lines_per_product(lines)
    p = products.select("code", "description", "category_description", "is_active", "sale_value")
    j = per_product.join(p, per_product["product_code"] == p["code"], "inner")
    # All rows of a group share product_code, so their distinct-order counts
    # are equal and max() returns it.
    g = j.groupBy(
        "product_code",
        F.col("description").alias("product_description"),
        "category_description",
        "is_active",
    ).agg(
        F.max("_orders").cast("bigint").alias("total_orders"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_revenue("_quantity")).cast(MONEY_SUM).alias("total_revenue"),
    )
    return g.select(
        "product_code", "product_description", "category_description", "is_active",
        "total_orders", "total_quantity", "total_revenue",
        ratio("total_revenue", "total_quantity").alias("avg_sale_value"),
    )


def gold_sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_product = lines.groupBy(F.col("product_code")).agg(F.sum("quantity").alias("_quantity"))
    p = products.select("code", "category_description", "sale_value")
    j = per_product.join(p, per_product["product_code"] == p["code"], "inner")
    return category_totals(j, "_quantity", line_revenue("_quantity"))


def category_totals(products: DataFrame, quantity: str = "total_quantity", revenue: Column | str = "total_revenue") -> DataFrame:
    """Sales by category from the sales of its products."""
    g = products.groupBy("category_description").agg(
        F.count_distinct("product_code").cast("bigint").alias("total_products_sold"),
        F.sum(quantity).cast("bigint").alias("total_quantity"),
        F.sum(revenue).cast(MONEY_SUM).alias("total_revenue"),
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grand = F.sum("total_revenue").over(everything)
    return g.select(
        "category_description", "total_products_sold", "total_quantity", "total_revenue",
        share_pct("total_revenue", grand).alias("revenue_share_pct"),
    )


def gold_sales_by_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return customer_totals(_orders_with_totals(orders, lines), "code", "_revenue")


def customer_totals(orders: DataFrame, code: str = "order_code", revenue: str = "total_revenue") -> DataFrame:
    """Sales by customer from the order summary, or from orders that carry their revenue."""
    g = orders.groupBy("customer_name", "customer_email").agg(
        F.count_distinct(code).cast("bigint").alias("total_orders"),
        F.sum(revenue).cast(MONEY_SUM).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return g.select(
        "customer_name", "customer_email", "total_orders", "total_revenue",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff(utc_date("last_order_date"), utc_date("first_order_date"))
        .cast("bigint").alias("days_as_customer"),
    )


def monthly_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders and revenue per UTC calendar month with joined rows."""
    j = _orders_with_totals(orders, lines)
    day = utc_date("order_date")
    m = j.select(
        F.year(day).alias("year"), F.month(day).alias("month"), "code", "_revenue"
    )
    g = m.groupBy("year", "month").agg(
        F.count_distinct("code").cast("bigint").alias("total_orders"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
    )
    return g.select("year", "month", period_text("year", "month").alias("period"),
                    "total_orders", "total_revenue")


def with_previous_month(monthly: DataFrame) -> DataFrame:
    """Add the previous month's revenue and growth.

    The previous month is the preceding row in (year, month) order, so gaps
    are not filled; a previous revenue of 0 counts as no previous month.
    """
    prev = F.lag("total_revenue").over(Window.orderBy("year", "month"))
    w = monthly.withColumn("prev_month_revenue", F.nullif(prev, F.lit(0).cast(MONEY_SUM)))
    return w.select(
        "year", "month", "period", "total_orders", "total_revenue",
        F.col("prev_month_revenue").cast(MONEY_SUM).alias("prev_month_revenue"),
        growth_pct("total_revenue", "prev_month_revenue").alias("mom_growth_pct"),
    )


def gold_sales_by_period(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return with_previous_month(monthly_totals(orders, lines))


def build_gold(silver) -> LazyTables:
    """The five marts over the silver tables, built on demand."""
    return LazyTables({name: (lambda t, n=name: GOLD_BUILDERS[n](silver)) for name in GOLD_BUILDERS})


# Which silver tables each mart reads.
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    "gold_order_summary": ("silver_orders", "silver_order_details"),
    "gold_sales_by_product": ("silver_order_details", "silver_products"),
    "gold_sales_by_category": ("silver_order_details", "silver_products"),
    "gold_sales_by_customer": ("silver_orders", "silver_order_details"),
    "gold_sales_by_period": ("silver_orders", "silver_order_details"),
}

GOLD_BUILDERS = {
    "gold_order_summary": lambda s: gold_order_summary(s["silver_orders"], s["silver_order_details"]),
    "gold_sales_by_product": lambda s: gold_sales_by_product(s["silver_order_details"], s["silver_products"]),
    "gold_sales_by_category": lambda s: gold_sales_by_category(s["silver_order_details"], s["silver_products"]),
    "gold_sales_by_customer": lambda s: gold_sales_by_customer(s["silver_orders"], s["silver_order_details"]),
    "gold_sales_by_period": lambda s: gold_sales_by_period(s["silver_orders"], s["silver_order_details"]),
}


def category_monthly_trend(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category description and UTC month: distinct orders, revenue, growth.

    Lines count when both their order and their product are known (the inner
    joins of the period and product marts).  The previous month is the
    category's preceding month with rows; a previous revenue of 0 counts as
    none.  The window is partitioned by category, so each window partition
    holds one category's months only.
    """
    per = lines.groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("_quantity"))
    o = orders.select(F.col("code"), "order_date")
    p = products.select(F.col("code").alias("_p_code"), "category_description", "sale_value")
    j = per.join(o, per["orders_code"] == o["code"], "inner").join(p, per["product_code"] == p["_p_code"], "inner")
    day = utc_date("order_date")
    g = j.groupBy("category_description", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count_distinct("code").cast("bigint").alias("total_orders"),
        F.sum(line_revenue("_quantity")).cast(MONEY_SUM).alias("total_revenue"),
    )
    prev = F.lag("total_revenue").over(Window.partitionBy("category_description").orderBy("year", "month"))
    w = g.withColumn("prev_month_revenue", F.nullif(prev, F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM))
    return w.select(
        "category_description", "year", "month", period_text("year", "month").alias("period"),
        "total_orders", "total_revenue", "prev_month_revenue",
        growth_pct("total_revenue", "prev_month_revenue").alias("mom_growth_pct"),
    )
