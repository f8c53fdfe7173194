"""A profile of stored tables: rows, NULLs and distinct values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .layers import Warehouse


def profile_table(df: DataFrame) -> DataFrame:
    """``column_name``, ``total_rows``, ``null_rows`` and ``distinct_values`` of each column.

    Columns whose names begin with an underscore are left out.  One scan
    answers for all columns; distinct values are exact.
    """
    columns = [c for c in df.columns if not c.startswith("_")]
    figures = df.agg(F.count("*").alias("rows"), *(
        f.alias(f"{kind}{i}") for i, c in enumerate(columns)
        for kind, f in (("nulls", F.count_if(F.col(f"`{c}`").isNull())), ("distinct", F.count_distinct(F.col(f"`{c}`"))))))
    return figures.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col("rows").alias("total_rows"), F.col(f"nulls{i}").alias("null_rows"),
        F.col(f"distinct{i}").alias("distinct_values")) for i, c in enumerate(columns)))))


def profile_warehouse(wh: Warehouse, layers=("bronze", "silver", "gold")) -> DataFrame:
    """The profile of every table of the given layers, but for raw envelopes."""
    parts = [profile_table(wh.read(layer, name)).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
             for layer in layers for name in wh.table_names(layer) if not name.startswith("raw_")]
    return reduce(DataFrame.unionByName, parts)
