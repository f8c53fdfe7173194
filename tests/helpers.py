"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

SOURCE_TABLES = ("tbcategories", "tbcustomers", "tbproducts", "tborders", "tborderdetail", "raw_tborders", "tbproductprices")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
