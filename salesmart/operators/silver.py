"""Silver: typed, defaulted and enriched copies of the bronze tables.

Each builder takes bronze tables (source columns plus ``_emitted_at`` and
``_normalized_at``) and returns the silver DataFrame; storage is the caller's
business.  Rules shared by all five:

* rows with a NULL key are dropped, every other row is kept (no dedup);
* missing text becomes ``''``, missing money ``0.00``, missing integers 0,
  a missing order time the epoch;
* lookups are left joins on the defaulted key, so an unknown or zero key
  keeps its row and gets the lookup's defaults;
* ``_ingested_at`` and ``_normalized_at`` come from the driving table.

The lookups join a large fact side to a dimension.  No broadcast is forced:
Catalyst broadcasts a dimension whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins, and
adaptive execution splits skewed keys (the delivery-fee product, the walk-in
customer) at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch, whole_seconds, zero_money
from ..schemas import MONEY
from .lazy import LazyTables


def _load_times(df: DataFrame) -> list:
    return [df["_emitted_at"].alias("_ingested_at"), df["_normalized_at"]]


def silver_categories(categories: DataFrame) -> DataFrame:
    c = categories.where(F.col("code").isNotNull())
    return c.select(
        c["code"].cast("bigint").alias("code"),
        F.coalesce(c["description"], F.lit("")).alias("description"),
        *_load_times(c),
    )


def silver_customers(customers: DataFrame) -> DataFrame:
    c = customers.where(F.col("code").isNotNull())
    return c.select(
        c["code"].cast("bigint").alias("code"),
        F.coalesce(c["Name"], F.lit("")).alias("name"),
        F.coalesce(c["Address"], F.lit("")).alias("address"),
        F.coalesce(c["Phone"], F.lit("")).alias("phone"),
        F.coalesce(c["Email"], F.lit("")).alias("email"),
        # BirthDate is a zone-less local date-time: its date is taken as written.
        F.to_date(c["BirthDate"].cast("timestamp_ntz")).alias("birth_date"),
        *_load_times(c),
    )


def silver_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    p = products.where(F.col("code").isNotNull()).select(
        F.col("code").cast("bigint").alias("code"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("salevalue").cast(MONEY), zero_money()).alias("sale_value"),
        F.coalesce(F.col("active") == F.lit(1), F.lit(False)).alias("is_active"),
        F.coalesce(F.col("category").cast("bigint"), F.lit(0).cast("bigint")).alias("category_code"),
        F.col("_emitted_at").alias("_ingested_at"),
        "_normalized_at",
    )
    cat = categories.select(
        F.col("code").alias("_cat_code"), F.col("description").alias("_cat_description")
    )
    j = p.join(cat, p["category_code"] == cat["_cat_code"], "left")
    return j.select(
        "code", "description", "sale_value", "is_active", "category_code",
        F.coalesce(F.col("_cat_description"), F.lit("")).alias("category_description"),
        "_ingested_at", "_normalized_at",
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Silver orders without the customer's name and email, for jobs that use neither."""
    return orders.where(F.col("code").isNotNull()).select(
        F.col("code").cast("bigint").alias("code"),
        F.coalesce(F.col("customer").cast("bigint"), F.lit(0).cast("bigint")).alias("customer_code"),
        whole_seconds(F.coalesce(F.col("orderdate").cast("timestamp"), epoch())).alias("order_date"),
        F.col("_emitted_at").alias("_ingested_at"),
        "_normalized_at",
    )


def silver_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    o = clean_orders(orders)
    cust = customers.select(
        F.col("code").alias("_cust_code"),
        F.col("name").alias("_cust_name"),
        F.col("email").alias("_cust_email"),
    )
    j = o.join(cust, o["customer_code"] == cust["_cust_code"], "left")
    return j.select(
        "code", "customer_code",
        F.coalesce(F.col("_cust_name"), F.lit("")).alias("customer_name"),
        F.coalesce(F.col("_cust_email"), F.lit("")).alias("customer_email"),
        "order_date", "_ingested_at", "_normalized_at",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Silver order lines without the product's description and price.

    Jobs that group by product start from these, so that a product on a large
    share of all lines is summed before it meets the product table.
    """
    return lines.where(F.col("orders").isNotNull() & F.col("product").isNotNull()).select(
        F.col("orders").cast("bigint").alias("orders_code"),
        F.col("product").cast("bigint").alias("product_code"),
        F.coalesce(F.col("quantity").cast("int"), F.lit(0)).alias("quantity"),
        F.coalesce(F.col("salesvalue").cast(MONEY), zero_money()).alias("line_total"),
        F.col("_emitted_at").alias("_ingested_at"),
        "_normalized_at",
    )


def silver_order_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    d = clean_lines(lines)
    prod = products.select(
        F.col("code").alias("_prod_code"),
        F.col("description").alias("_prod_description"),
        F.col("sale_value").alias("_prod_sale_value"),
    )
    j = d.join(prod, d["product_code"] == prod["_prod_code"], "left")
    return j.select(
        "orders_code", "product_code",
        F.coalesce(F.col("_prod_description"), F.lit("")).alias("product_description"),
        F.coalesce(F.col("_prod_sale_value"), zero_money()).alias("sale_value"),
        "quantity", "line_total", "_ingested_at", "_normalized_at",
    )


def build_silver(bronze: Mapping[str, DataFrame]) -> LazyTables:
    """The five silver tables over the five bronze tables, built on demand."""
    return LazyTables({
        "silver_categories": lambda t: silver_categories(bronze["tbcategories"]),
        "silver_customers": lambda t: silver_customers(bronze["tbcustomers"]),
        "silver_products": lambda t: silver_products(bronze["tbproducts"], t["silver_categories"]),
        "silver_orders": lambda t: silver_orders(bronze["tborders"], t["silver_customers"]),
        "silver_order_details": lambda t: silver_order_details(bronze["tborderdetail"], t["silver_products"]),
    })
