"""Data-quality checks.

A check returns its violation rows; none means pass.  A verdict counts them.
Suites run many checks and report one verdict row per check:
``table_name, column_name, check_name, failures, should_warn, should_error``.

Plan shape.  All not-null checks of a table are answered by one scan with
one ``count_if`` per column (an aggregate with map-side combining), not one
query per column.  A unique check is a grouped count over the one column; a
relationships check is a left anti join of child keys against parent keys.
The suite is a single union, so one action runs every check and only the
verdict rows (one per check) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"


# Single checks: each returns the violating rows.

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, all columns unchanged; '' and 0 pass."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    g = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return g.where(F.col("n_records") > 1)


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row per child row whose non-NULL key matches no parent key.

    A left anti join: repeated parent keys do not multiply child rows, and the
    planner may broadcast the parent key column when it is small.
    """
    keys = parent.select(F.col(field).alias("_parent_key"))
    c = child.where(F.col(column).isNotNull()).select(F.col(column).alias("from_field"))
    return c.join(keys, c["from_field"] == keys["_parent_key"], "left_anti")


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    values = list(values)
    if not values:
        raise ValueError("accepted_values needs a non-empty list of values")
    if any(v is None for v in values):
        raise ValueError("accepted_values cannot accept NULL; NULL is never reported")
    c = F.col(column)
    outside = df.where(c.isNotNull() & ~c.isin(values))
    return outside.groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records"))


def verdict(violations: DataFrame) -> DataFrame:
    """One row: failures, and both flags true exactly when failures != 0."""
    n = violations.agg(F.count(F.lit(1)).alias("failures"))
    return _flags(n)


def _flags(df: DataFrame) -> DataFrame:
    bad = F.col("failures") != F.lit(0)
    return df.withColumn("should_warn", bad).withColumn("should_error", bad)


# Suites.

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple = field(default=())


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check(table, c, NOT_NULL) for c in cols]


SILVER_CHECKS: tuple[Check, ...] = tuple(
    _nn("silver_categories", "code", "description")
    + [Check("silver_categories", "code", UNIQUE)]
    + _nn("silver_products", "code", "description", "sale_value", "is_active", "category_code",
          "category_description")
    + [Check("silver_products", "code", UNIQUE),
       Check("silver_products", "category_code", RELATIONSHIPS, "silver_categories", "code")]
    + _nn("silver_customers", "code", "name", "email")
    + [Check("silver_customers", "code", UNIQUE)]
    + _nn("silver_orders", "code", "customer_code", "order_date")
    + [Check("silver_orders", "code", UNIQUE),
       Check("silver_orders", "customer_code", RELATIONSHIPS, "silver_customers", "code")]
    + _nn("silver_order_details", "orders_code", "product_code", "quantity")
    + [Check("silver_order_details", "orders_code", RELATIONSHIPS, "silver_orders", "code"),
       Check("silver_order_details", "product_code", RELATIONSHIPS, "silver_products", "code")]
)

GOLD_CHECKS: tuple[Check, ...] = tuple(
    _nn("gold_order_summary", "order_code", "order_date", "customer_name", "total_items",
        "total_revenue", "avg_item_value")
    + [Check("gold_order_summary", "order_code", UNIQUE)]
    + _nn("gold_sales_by_product", "product_code", "product_description", "is_active",
          "total_orders", "total_revenue")
    + _nn("gold_sales_by_category", "category_description", "total_revenue", "revenue_share_pct")
    + _nn("gold_sales_by_customer", "customer_email", "customer_name", "total_orders",
          "total_revenue")
    + _nn("gold_sales_by_period", "period", "total_orders", "total_revenue")
    + [Check("gold_sales_by_period", "period", UNIQUE)]
)


def _row(table: str, column: str, kind: str, failures: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    ]


def run_checks(tables: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Evaluate a suite; one verdict row per check, as one lazy DataFrame."""
    checks = list(checks)
    parts: list[DataFrame] = []
    null_cols: dict[str, list[str]] = {}
    for chk in checks:
        if chk.kind == NOT_NULL:
            null_cols.setdefault(chk.table, []).append(chk.column)
    for table, cols in null_cols.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        rows = F.array(*[
            F.struct(*_row(table, c, NOT_NULL, F.col(f"_n{i}"))) for i, c in enumerate(cols)
        ])
        parts.append(counts.select(F.inline(rows)))
    for chk in checks:
        if chk.kind == NOT_NULL:
            continue
        if chk.kind == UNIQUE:
            v = unique(tables[chk.table], chk.column)
        elif chk.kind == RELATIONSHIPS:
            v = relationships(tables[chk.table], chk.column, tables[chk.parent], chk.parent_column)
        elif chk.kind == ACCEPTED_VALUES:
            v = accepted_values(tables[chk.table], chk.column, chk.values)
        else:
            raise ValueError(f"unknown check kind {chk.kind!r}")
        parts.append(v.agg(*_row(chk.table, chk.column, chk.kind, F.count(F.lit(1)))))
    if not parts:
        raise ValueError("no checks to run")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return _flags(report)


def quality_silver(silver: dict[str, DataFrame]) -> DataFrame:
    """The 25 silver checks: 17 not-null, 4 unique, 4 relationships."""
    return run_checks(silver, SILVER_CHECKS)


def quality_gold(gold: dict[str, DataFrame]) -> DataFrame:
    """The 23 gold checks: 21 not-null, 2 unique."""
    return run_checks(gold, GOLD_CHECKS)


class ChecksFailed(RuntimeError):
    """Raised when a suite reports failures; carries the collected report."""

    def __init__(self, report: DataFrame, failed: list[tuple[str, str, str, int]]):
        self.report = report
        self.failed = failed
        names = ", ".join(f"{t}.{c} {k} ({n})" for t, c, k, n in failed)
        super().__init__(f"{len(failed)} data check(s) failed: {names}")
