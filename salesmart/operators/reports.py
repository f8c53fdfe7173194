"""Reports over the marts and previews of the cleaned tables.

Top-k reports are ``orderBy(...).limit(n)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps only its own best ``n`` rows and
one final task merges them, so the work per task stays bounded by ``n`` at
any input size.  Every ordering ends in a unique key so that ties have one
answer.  Text orders by character code (Spark's binary string collation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_N = 10


def report_recent_orders(order_summary: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    top = order_summary.orderBy(F.col("order_date").desc(), F.col("order_code").asc()).limit(n)
    return top.select("order_code", "order_date", "customer_name", "total_items",
                      "total_revenue", "avg_item_value")


def report_top_products(sales_by_product: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    top = sales_by_product.orderBy(F.col("total_revenue").desc(), F.col("product_code").asc()).limit(n)
    return top.select("product_description", "category_description", "total_orders", "total_revenue")


def report_category_share(sales_by_category: DataFrame) -> DataFrame:
    return sales_by_category.orderBy(
        F.col("total_revenue").desc(), F.col("category_description").asc()
    ).select("category_description", "total_revenue", "revenue_share_pct")


def report_top_customers(sales_by_customer: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    top = sales_by_customer.orderBy(
        F.col("total_revenue").desc(), F.col("customer_email").asc(), F.col("customer_name").asc()
    ).limit(n)
    return top.select("customer_name", "total_orders", "total_revenue", "avg_order_value",
                      "days_as_customer")


def report_monthly_trend(sales_by_period: DataFrame) -> DataFrame:
    return sales_by_period.orderBy("year", "month").select(
        "period", "total_orders", "total_revenue", "prev_month_revenue", "mom_growth_pct"
    )


def preview_products(products: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    return products.orderBy("code").limit(n).select(
        "code", "description", "sale_value", "is_active", "category_description"
    )


def preview_orders(orders: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    return orders.orderBy("code").limit(n).select("code", "customer_name", "customer_email", "order_date")


def preview_order_details(details: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    cols = ["orders_code", "product_description", "quantity", "sale_value", "line_total"]
    return details.select(*cols).orderBy(*[F.col(c).asc() for c in cols]).limit(n)


def preview_bronze(bronze: DataFrame, n: int = DEFAULT_N, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows of a bronze table, all columns, NULLs first.

    Ordered by the given columns (by default every source column, then the
    row id), so the preview is the same on every run.
    """
    meta = {"_row_id", "_emitted_at", "_normalized_at", "_row_hash", "_payload"}
    keys = order_by or [c for c in bronze.columns if c not in meta] + ["_row_id"]
    return bronze.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
