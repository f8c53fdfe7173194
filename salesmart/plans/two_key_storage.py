"""Order lines stored so that a lookup of an order or of a product skips most files.

Sorting by one key serves only lookups by that key.  Here both keys are turned
into ranks of equal frequency, whose bits are interleaved.  Lines that lie close
on this curve have similar orders and similar products, so that each file covers
a small range of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .layers import Warehouse

TABLE = "order_lines_by_two_keys"
BITS = 5  # ranks per key, as a power of two


def _rank(lines: DataFrame, key: str) -> Column:
    """The rank of a key, from 0 to 2^BITS - 1; a few dozen borders reach the driver."""
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    borders = sorted(set(lines.select(F.col(key).cast("double")).approxQuantile(key, shares, 0.002)))
    return F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col(key))) if borders else F.lit(0)


def store_by_two_keys(wh: Warehouse, lines: DataFrame, keys: tuple[str, str] = ("orders_code", "product_code"),
                      files: int = 64) -> DataFrame:
    """Store all columns and rows of ``lines`` in about ``files`` files; returns the stored table."""
    ranks = [_rank(lines, key) for key in keys]
    curve = sum((F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), 2 * bit + 1 - i)
                 for bit in range(BITS) for i, rank in enumerate(ranks)), F.lit(0))
    placed = lines.withColumn("_curve", curve).repartitionByRange(files, "_curve", *keys)
    return wh.materialize(placed.drop("_curve"), "silver", TABLE, sort_by=keys)


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of the stored table: its lines and the smallest and largest value of both keys."""
    ends = [f(key).alias(f"{name}_{short}") for key, short in (("orders_code", "order"), ("product_code", "product"))
            for name, f in (("min", F.min), ("max", F.max))]
    return stored.select("orders_code", "product_code", F.col("_metadata.file_name").alias("file_name")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"), *ends)
