"""Placement of documents on a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring of 64-bit hashes.  A document
belongs to the first node clockwise of its own hash.  A shard takes no more
documents than its capacity: those beyond it continue clockwise to the next
node whose shard has room.  The capacities add up to the number of documents
and differ by at most one, so the shards do as well, while most documents
still lie where the plain ring puts them.  A shard's nodes do not depend on how
many shards there are, so one more shard moves little beyond what it takes in.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch


_BLOCKS = 4096


def place(arcs: list[tuple[int, int]], capacity: list[int]) -> list[tuple[int, int, int]]:
    """Spread the arcs of a ring over shards.

    ``arcs`` lists, clockwise, the shard that owns each arc and how many keys
    the arc holds.  Returns runs (start, length, shard) over the keys numbered
    along the ring.  A shard first keeps keys of its own arcs.  The last keys
    of an arc are the ones that move on.
    """
    room = list(capacity)
    runs, over, start = [], [], 0
    for i, (shard, count) in enumerate(arcs):
        kept = min(count, room[shard])
        room[shard] -= kept
        runs.append((start, kept, shard))
        if count > kept:
            over.append((i, start + kept, count - kept))
        start += count
    for i, start, count in over:
        node = i
        while count:
            node = (node + 1) % len(arcs)
            shard = arcs[node][0]
            moved = min(count, room[shard])
            room[shard] -= moved
            runs.append((start, moved, shard))
            start, count = start + moved, count - moved
    return sorted(run for run in runs if run[1])


def assign_shards(docs: DataFrame, shards: int = 8, virtual_nodes: int = 128,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the UTF-8 length of the text plus one.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in ring order.  NULL ids and repeated
    ids are placed like any other; repeated rows get slots of their own.

    One range shuffle orders documents and nodes together along the ring, and
    the texts stay behind.  The driver sees one count per partition and one
    position per virtual node.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keys = docs.select(
        F.xxhash64(F.col(id_col)).alias("position"), F.lit(None).cast("int").alias("node"),
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    nodes = spark.range(shards * virtual_nodes).select(
        F.xxhash64(F.lit("node"), "id").alias("position"), F.floor(F.col("id") / virtual_nodes).cast("int").alias("node"),
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("size"),
        F.lit(None).cast("long").alias("text_crc32"))
    order = ["position", "node", "doc_id", "text_crc32", "size"]
    ring = Scratch(spark, "ring").store(
        keys.unionByName(nodes).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id()), "ring")

    part, offset = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    rows_of = {r["part"]: r["count"] for r in ring.groupBy(part.alias("part")).count().collect()}
    before, total = {}, 0
    for p in sorted(rows_of):
        before[p] = total
        total += rows_of[p]
    # Documents before each node: its place in the common order, less the nodes before it.
    marks = ring.where("node is not null").select("node", part.alias("part"), offset.alias("offset")).collect()
    marks = sorted((before[m["part"]] + m["offset"], m["node"]) for m in marks)
    n = total - len(marks)
    arcs, last, nodes_before = [], 0, []
    for i, (at, node) in enumerate(marks):
        arcs.append((node, at - i - last))
        last = at - i
        nodes_before.append(at)
    tail = n - last  # past the last node, the ring goes on at the first
    arcs.append((arcs[0][0], tail))

    runs = place(arcs, [n // shards + (s < n % shards) for s in range(shards)])
    width = max(1, -(-(total + 1) // _BLOCKS))
    blocks, slots = [], defaultdict(int)
    ends = iter(nodes_before + [total])
    # Back to places in the common order: runs are cut where a node lies between their documents.
    node_at, passed = next(ends), 0
    for start, length, shard in runs:
        while length:
            while start + passed >= node_at:
                passed += 1
                node_at = next(ends)
            piece = min(length, node_at - (start + passed))
            first = start + passed
            for block in range(first // width, (first + piece - 1) // width + 1):
                blocks.append((block, first, first + piece, shard, slots[shard]))
            slots[shard] += piece
            start, length = start + piece, length - piece
    # At most one row per block and two per run and node, whatever the number of documents.
    table = spark.createDataFrame(blocks, "block long, first long, end long, shard int, slot0 long")
    starts = spark.createDataFrame(sorted(before.items()), "part long, before long")
    placed = (ring.where("node is null").withColumn("part", part).join(F.broadcast(starts), "part")
              .withColumn("at", F.col("before") + offset)
              .withColumn("block", F.floor(F.col("at") / width)))
    inside = (placed["block"] == table["block"]) & (placed["at"] >= table["first"]) & (placed["at"] < table["end"])
    return placed.join(F.broadcast(table), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot0") + F.col("at") - F.col("first")).alias("slot"))
