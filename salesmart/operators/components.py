"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of links ``a``, ``b`` but the roots.

    Alternates two steps until every link leads to a root: each node's larger
    neighbours are linked to its smallest neighbour, then each node and its
    smaller neighbours are.  Both keep components intact and shorten every
    path, so rounds grow with the logarithm of a component's size.  Each round
    is stored before the next, and only a count and a checksum reach the driver.
    """
    scratch = Scratch(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = scratch.store(small.select("e.a", "e.b").where("a <> b").distinct(), f"round-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
