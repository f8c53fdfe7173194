"""How many different customers were active in any range of days, from stored summaries alone.

Distinct customers of single days do not add up, but sketches of them merge.
Sketches are stored for days and for blocks of 8, 64 and 512 days, so that any
range is made up of a few of them.  With 2^14 registers the standard error is
0.8%; small numbers are nearly exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from .layers import Warehouse

TABLE = "customer_sketches"
REGISTERS = 14  # as a power of two
BLOCK, LEVELS = 8, 4


def _day_number(day: Column) -> Column:
    return F.unix_date(day).cast("long")


def store_customer_sketches(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Summarise silver orders by day and by blocks of days; a customer is one name and email."""
    customer = F.concat_ws(":", F.char_length("customer_name").cast("string"), "customer_name", "customer_email")
    sketches = wh.materialize(
        orders.groupBy(_day_number(utc_date("order_date")).alias("block")).agg(
            F.hll_sketch_agg(customer, REGISTERS).alias("sketch")).select(F.lit(0).alias("level"), "block", "sketch"),
        "gold", f"{TABLE}_days")
    levels = sketches
    for level in range(1, LEVELS):
        levels = levels.unionByName(sketches.groupBy(F.floor(F.col("block") / BLOCK ** level).alias("block")).agg(
            F.hll_union_agg("sketch").alias("sketch")).select(F.lit(level).alias("level"), "block", "sketch"))
    return wh.materialize(levels, "gold", TABLE, sort_by=["level", "block"])


def active_customers(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``customers`` to ranges of days (``first`` and ``last``, both included).

    Every column of ``ranges`` is kept; equal rows come once.
    """
    first, end = _day_number(F.col("first")), _day_number(F.col("last")) + 1

    def inside(level: int) -> tuple[Column, Column]:
        """The blocks of a level that lie wholly in the range, as a half-open interval."""
        return F.ceil(first / BLOCK ** level).cast("long"), F.floor(end / BLOCK ** level).cast("long")

    def pieces(level: int) -> Column:
        """The blocks of a level that belong to the range; what larger blocks cover is left to them."""
        start, stop = inside(level)
        blocks = F.coalesce(F.when(start < stop, F.sequence(start, stop - 1)), F.array().cast("array<bigint>"))
        if level + 1 < LEVELS:
            over, under = (edge * BLOCK for edge in inside(level + 1))
            blocks = F.filter(blocks, lambda b: (b < over) | (b >= under))
        return F.transform(blocks, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    wanted = ranges.select(*ranges.columns, F.explode_outer(F.concat(*map(pieces, range(LEVELS)))).alias("_piece")).select(
        *ranges.columns, "_piece.level", "_piece.block")
    found = wanted.join(sketches, ["level", "block"], "left").groupBy(*ranges.columns).agg(F.hll_union_agg("sketch").alias("_all"))
    return found.select(*ranges.columns, F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("long").alias("customers"))


def rolling_activity(sketches: DataFrame, spans: tuple[int, ...] = (30, 365)) -> DataFrame:
    """For every date from the first to the last with orders, the customers of the days up to it."""
    days = sketches.where("level = 0").agg(F.min("block").cast("int").alias("a"), F.max("block").cast("int").alias("b")).where("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("n")).select(F.date_from_unix_date("n").alias("last"))
    span = F.explode(F.array(*map(F.lit, spans))).alias("span")
    ranges = days.select("last", span).withColumn("first", F.date_sub("last", F.col("span") - 1))
    counted = active_customers(sketches, ranges)
    return counted.groupBy(F.col("last").alias("day")).agg(
        *(F.max(F.when(F.col("span") == n, F.col("customers"))).alias(f"active_{n}_days") for n in spans))
