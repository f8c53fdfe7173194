"""Keeping the five marts up to date by what changed in the sources.

The sources come as snapshots.  They are compared with what the last run saw,
and only orders, products, customers and months that a difference touches are
worked out again.  Sums per product and month take in additions and
retractions: a deleted or changed order first takes back what it had added.
Marts are derived from each other where one holds all that the other needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import line_revenue, period_text, ratio, utc_date, zero_money
from ..operators.gold import category_totals, customer_totals, summarize_orders, with_previous_month
from ..operators.lazy import LazyTables
from ..operators.silver import clean_lines
from ..schemas import MONEY_SUM
from .kept_tables import KeptTables, differences
from .layers import Warehouse
from .workspace import Scratch

LAYER = "gold"
KEYS = {
    "kept_units": ("orders_code", "product_code"),
    "kept_orders": ("code",),
    "kept_products": ("code",),
    "kept_product_units": ("product_code",),
    "kept_order_summary": ("order_code",),
    "kept_sales_by_product": ("product_code",),
    "kept_sales_by_category": ("category_description",),
    "kept_sales_by_customer": ("customer_name", "customer_email"),
    "kept_sales_by_period": ("period",),
}


def kept_marts(wh: Warehouse) -> KeptTables:
    """The marts and what is remembered of the sources; ``read('kept_sales_by_period')`` and so on."""
    return KeptTables(wh, LAYER, KEYS)


def apply_changes(wh: Warehouse, silver: LazyTables, lines: DataFrame) -> DataFrame:
    """Bring the kept marts up to date with the sources; returns what changed in the order summary.

    ``silver`` holds the silver tables of the sources as they are now, and
    ``lines`` the order lines as in bronze.  The first run takes in everything.
    Returns ``order_code``, ``before`` and ``after``, the rows of the summary
    as structs, NULL where there is none.
    """
    kept, scratch = kept_marts(wh), Scratch(wh.spark, "mart-changes")

    def changed(name: str, now: DataFrame, before: DataFrame | None) -> DataFrame:
        """Store and stage what differs, so that later steps read it instead of working it out again."""
        found = scratch.store(differences(before, now, KEYS[name]), name)
        kept.write(name, found)
        return found

    # What the sources say now, against what they said.
    per_order = clean_lines(lines).groupBy("orders_code", "product_code").agg(F.sum("quantity").alias("quantity"))
    units = scratch.store(per_order, "units-now")
    orders = silver["silver_orders"].select("code", "order_date", "customer_name", "customer_email")
    products = silver["silver_products"].select("code", "description", "category_description", "is_active", "sale_value")
    new_units = changed("kept_units", units, kept.read("kept_units"))
    new_orders = changed("kept_orders", orders, kept.read("kept_orders"))
    new_products = changed("kept_products", products, kept.read("kept_products"))

    # Orders whose summary may differ: changed themselves, in their lines, or in the price of what they hold.
    zero = zero_money()
    repriced = new_products.where(F.coalesce("before.sale_value", zero) != F.coalesce("after.sale_value", zero)).select(
        F.col("code").alias("product_code"))
    touched = scratch.store(
        new_orders.select("code").unionByName(new_units.select(F.col("orders_code").alias("code"))).unionByName(
            units.join(repriced, "product_code", "left_semi").select(F.col("orders_code").alias("code"))).distinct(), "touched")
    prices = products.select(F.col("code").alias("product_code"), "sale_value")
    sums = (units.join(touched.withColumnRenamed("code", "orders_code"), "orders_code", "left_semi")
            .join(prices, "product_code", "left").withColumn("sale_value", F.coalesce("sale_value", zero))
            .groupBy(F.col("orders_code").alias("code")).agg(
                F.sum("quantity").alias("_items"), F.sum(line_revenue()).alias("_revenue")))
    summary = summarize_orders(orders.join(sums, "code"))
    old_summary = kept.read("kept_order_summary")
    if old_summary is not None:
        old_summary = old_summary.join(touched.withColumnRenamed("code", "order_code"), "order_code", "left_semi")
    new_summary = changed("kept_order_summary", summary, old_summary)

    _change_products(kept, changed, new_units, new_products, products)
    _change_months(kept, changed, new_summary)
    _change_customers(kept, changed, new_summary, old_summary is None)
    kept.commit()
    return new_summary


def order_changes(changed: DataFrame) -> DataFrame:
    """What :func:`apply_changes` returns, as ``order_code``, ``change``, ``revenue_before`` and ``revenue_after``."""
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return changed.select("order_code", change.alias("change"), F.col("before.total_revenue").alias("revenue_before"),
                          F.col("after.total_revenue").alias("revenue_after"))


def _now(kept: KeptTables, name: str, found: DataFrame) -> DataFrame:
    """A kept table with staged changes taken in."""
    new, before = found.where("after is not null").select("after.*"), kept.read(name)
    return new if before is None else before.join(found, list(KEYS[name]), "left_anti").unionByName(new)


def _added(found: DataFrame, group: list, **sums) -> DataFrame:
    """What additions bring and retractions take back, per group: each sum over ``after`` less that over ``before``."""
    sides = [found.where(f"{side} is not null").select(f"{side}.*").select(
        *group, *((value * sign).alias(name) for name, value in sums.items())) for side, sign in (("after", 1), ("before", -1))]
    names = [c for c in sides[0].columns if c not in sums]
    return sides[0].unionByName(sides[1]).groupBy(*names).agg(*(F.sum(name).alias(name) for name in sums))


def _summed(before: DataFrame | None, added: DataFrame, key: str) -> DataFrame:
    """Stored sums with additions and retractions taken in, for the keys that have any."""
    if before is None:
        return added
    sums = [c for c in added.columns if c != key]
    rows = before.join(added.select(key), key, "left_semi").select(added.columns).unionByName(added)
    return rows.groupBy(key).agg(*(F.sum(c).cast(added.schema[c].dataType).alias(c) for c in sums))


def _only(before: DataFrame | None, keys: DataFrame, key: list[str]) -> DataFrame | None:
    return None if before is None else before.join(keys, key, "left_semi")


def _change_products(kept, changed, new_units, new_products, products) -> None:
    added = _added(new_units, ["product_code"], orders=F.lit(1).cast("long"), quantity=F.col("quantity"))
    before = kept.read("kept_product_units")
    sums = _summed(before, added, "product_code").where("orders > 0")
    found = changed("kept_product_units", sums, _only(before, added, ["product_code"]))

    touched = found.select("product_code").unionByName(new_products.select(F.col("code").alias("product_code"))).distinct()
    totals = _now(kept, "kept_product_units", found).join(touched, "product_code", "left_semi")
    revenue = line_revenue("quantity").cast(MONEY_SUM)
    sales = totals.join(products.withColumnRenamed("code", "product_code"), "product_code").select(
        "product_code", F.col("description").alias("product_description"), "category_description", "is_active",
        F.col("orders").alias("total_orders"), F.col("quantity").alias("total_quantity"), revenue.alias("total_revenue"),
        ratio(revenue, "quantity").alias("avg_sale_value"))
    found = changed("kept_sales_by_product", sales, _only(kept.read("kept_sales_by_product"), touched, ["product_code"]))
    categories = category_totals(_now(kept, "kept_sales_by_product", found))
    changed("kept_sales_by_category", categories, kept.read("kept_sales_by_category"))


def _change_months(kept, changed, new_summary) -> None:
    day = utc_date("order_date")
    period = period_text(F.year(day), F.month(day)).alias("period")
    added = _added(new_summary, [period], total_orders=F.lit(1).cast("long"), total_revenue=F.col("total_revenue"))
    before = kept.read("kept_sales_by_period")
    months = _summed(before, added, "period").where("total_orders > 0")
    if before is not None:
        months = months.unionByName(before.join(added, "period", "left_anti").select(months.columns))
    year, month = (F.substring("period", *at).cast("int").alias(name) for name, at in (("year", (1, 4)), ("month", (6, 2))))
    months = months.select(year, month, "period", "total_orders", F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
    changed("kept_sales_by_period", with_previous_month(months), before)


def _change_customers(kept, changed, new_summary, first: bool) -> None:
    """First and last orders cannot be taken back, so touched customers are summed again from the order summary."""
    key = ["customer_name", "customer_email"]
    orders = _now(kept, "kept_order_summary", new_summary)
    if first:
        changed("kept_sales_by_customer", customer_totals(orders), None)
        return
    touched = new_summary.select(F.explode(F.array("before", "after")).alias("o")).where("o is not null").select(
        *(f"o.{c}" for c in key)).distinct()
    changed("kept_sales_by_customer", customer_totals(orders.join(touched, key, "left_semi")),
            _only(kept.read("kept_sales_by_customer"), touched, key))
