"""Source validation against the declared source schema.

Rules: keys present (not NULL) and unique, required order times present, and
text within the declared column lengths (in characters; NULL passes).  One
row per rule with the number of offending rows, zero included.

Plan shape.  One scan per table answers its not-null and length rules with
``count_if`` aggregates.  A unique rule counts the rows whose value occurs
more than once: a grouped count on the key, whose partial aggregation keeps
the shuffle to one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import SOURCE_TEXT_LIMITS

KEY_TABLES = ("tbcategories", "tbcustomers", "tbproducts", "tborders")
REQUIRED = {"tborders": ("orderdate",)}


def _rule(table: str, column: str, rule: str, failures: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        failures.cast("bigint").alias("failures"),
    )


def _duplicated_rows(df: DataFrame, column: str) -> Column:
    g = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_dup"))


def validate_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rule, failures`` for the 15 source rules."""
    parts: list[DataFrame] = []
    for table in ("tbcategories", "tbcustomers", "tbproducts", "tborders"):
        df = sources[table]
        rules = [_rule(table, "code", "not_null", F.count_if(F.col("code").isNull()))]
        for col in REQUIRED.get(table, ()):
            rules.append(_rule(table, col, "not_null", F.count_if(F.col(col).isNull())))
        for col, limit in SOURCE_TEXT_LIMITS.get(table, {}).items():
            too_long = F.coalesce(F.char_length(F.col(col)) > F.lit(limit), F.lit(False))
            rules.append(_rule(table, col, "max_length", F.count_if(too_long)))
        parts.append(df.agg(F.array(*rules).alias("_r")).select(F.inline("_r")))
        dup = _duplicated_rows(df, "code")
        parts.append(dup.select(F.inline(F.array(_rule(table, "code", "unique", F.col("_dup"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
