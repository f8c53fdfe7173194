"""Declared schemas of every table the engine reads or writes.

Source tables keep the operational database's column names (mixed case for
customers).  Bronze adds load metadata, silver renames and types, gold
aggregates.  Keys are 64-bit integers throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()
_DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source tables, as the operational database declares them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "tbcategories": _struct(("code", _L), ("description", _S)),
    "tbcustomers": _struct(
        ("code", _L), ("Name", _S), ("Address", _S), ("Phone", _S), ("Email", _S),
        ("BirthDate", _NTZ),
    ),
    "tbproducts": _struct(
        ("code", _L), ("description", _S), ("salevalue", MONEY), ("active", _I), ("category", _L),
    ),
    "tborders": _struct(("code", _L), ("customer", _L), ("orderdate", _TS)),
    "tborderdetail": _struct(("product", _L), ("orders", _L), ("quantity", _I), ("salesvalue", MONEY)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Declared maximum text lengths of the source columns, in characters.
SOURCE_TEXT_LIMITS: dict[str, dict[str, int]] = {
    "tbcategories": {"description": 150},
    "tbproducts": {"description": 150},
    "tbcustomers": {"Name": 100, "Address": 250, "Phone": 25, "Email": 100},
}

# Raw extract envelopes: row id, the record as JSON text, emission time.
RAW_SCHEMA = _struct(("_row_id", _S), ("_payload", _S), ("_emitted_at", _TS))

# Load metadata appended to every normalized bronze table.
BRONZE_META = _struct(
    ("_row_id", _S), ("_emitted_at", _TS), ("_normalized_at", _TS), ("_row_hash", _S)
)

# Order record carried by the raw order extracts.
RAW_ORDER_RECORD = _struct(("code", _L), ("customer", _L), ("orderdate", _TS))

LOAD_TIMES = _struct(("_ingested_at", _TS), ("_normalized_at", _TS))

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "silver_categories": _struct(("code", _L), ("description", _S), *[(f.name, f.dataType) for f in LOAD_TIMES]),
    "silver_customers": _struct(
        ("code", _L), ("name", _S), ("address", _S), ("phone", _S), ("email", _S), ("birth_date", _D),
        *[(f.name, f.dataType) for f in LOAD_TIMES],
    ),
    "silver_products": _struct(
        ("code", _L), ("description", _S), ("sale_value", MONEY), ("is_active", _B),
        ("category_code", _L), ("category_description", _S),
        *[(f.name, f.dataType) for f in LOAD_TIMES],
    ),
    "silver_orders": _struct(
        ("code", _L), ("customer_code", _L), ("customer_name", _S), ("customer_email", _S),
        ("order_date", _TS), *[(f.name, f.dataType) for f in LOAD_TIMES],
    ),
    "silver_order_details": _struct(
        ("orders_code", _L), ("product_code", _L), ("product_description", _S), ("sale_value", MONEY),
        ("quantity", _I), ("line_total", MONEY), *[(f.name, f.dataType) for f in LOAD_TIMES],
    ),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "gold_order_summary": _struct(
        ("order_code", _L), ("order_date", _TS), ("customer_name", _S), ("customer_email", _S),
        ("total_items", _L), ("total_revenue", MONEY_SUM), ("avg_item_value", _DBL),
    ),
    "gold_sales_by_product": _struct(
        ("product_code", _L), ("product_description", _S), ("category_description", _S),
        ("is_active", _B), ("total_orders", _L), ("total_quantity", _L),
        ("total_revenue", MONEY_SUM), ("avg_sale_value", _DBL),
    ),
    "gold_sales_by_category": _struct(
        ("category_description", _S), ("total_products_sold", _L), ("total_quantity", _L),
        ("total_revenue", MONEY_SUM), ("revenue_share_pct", _DBL),
    ),
    "gold_sales_by_customer": _struct(
        ("customer_name", _S), ("customer_email", _S), ("total_orders", _L),
        ("total_revenue", MONEY_SUM), ("avg_order_value", _DBL), ("first_order_date", _TS),
        ("last_order_date", _TS), ("days_as_customer", _L),
    ),
    "gold_sales_by_period": _struct(
        ("year", _I), ("month", _I), ("period", _S), ("total_orders", _L),
        ("total_revenue", MONEY_SUM), ("prev_month_revenue", MONEY_SUM), ("mom_growth_pct", _DBL),
    ),
}

# Physical sort keys of the stored silver and gold tables.
SORT_KEYS: dict[str, tuple[str, ...]] = {
    "silver_categories": ("code",),
    "silver_customers": ("code",),
    "silver_products": ("code",),
    "silver_orders": ("code",),
    "silver_order_details": ("orders_code", "product_code"),
    "gold_order_summary": ("order_date", "order_code"),
    "gold_sales_by_product": ("product_code",),
    "gold_sales_by_category": ("category_description",),
    "gold_sales_by_customer": ("customer_email",),
    "gold_sales_by_period": ("year", "month"),
}

# Stored tables bucketed on their join key: orders and their lines share the
# order code, so per-order aggregation and the order join need no shuffle.
BUCKET_KEYS: dict[str, tuple[str, ...]] = {
    "silver_orders": ("code",),
    "silver_order_details": ("orders_code",),
}

CHECK_REPORT = _struct(
    ("table_name", _S), ("column_name", _S), ("check_name", _S), ("failures", _L),
    ("should_warn", _B), ("should_error", _B),
)

TABLE_STATS = _struct(("name", _S), ("engine", _S), ("total_rows", _L))


def nullable(schema: T.StructType) -> T.StructType:
    """The same fields, every one nullable (the bronze form of a source)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
