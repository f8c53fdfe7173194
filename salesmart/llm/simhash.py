"""SimHash near-duplicates by covering locality-sensitive hashing.

Fingerprints that differ in at most ``radius`` bits must meet in some table.
Every bit position gets a nonzero vector of ``radius + 1`` bits, and table v
compares the positions whose vector has odd parity with v.  The vectors of any
``radius`` positions leave a nonzero v that is orthogonal to all of them, and
its table ignores exactly those positions.  So no pair within the radius is
missed, with ``2 ** (radius + 1) - 1`` tables.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.plans.workspace import Scratch

from .storage import documents

BITS = 64
_CHUNK = 1 << 16
_ROWS = 256


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words.

    Words are runs without ASCII white space, A-Z in lower case.  Repeated
    shingles count each time.  A text of fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _CHUNK):
        octets = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long, of every row."""

    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """One bit mask per table, as signed 64-bit integers."""
    tables = range(1, 2 ** (radius + 1))
    vectors = [1 + position % len(tables) for position in range(BITS)]
    masks = [sum(1 << i for i, vector in enumerate(vectors) if (vector & table).bit_count() % 2) for table in tables]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """The index of the first fingerprint that each one reaches by steps within the radius."""
    label = np.arange(len(prints))
    while True:
        lower = label.copy()
        for i in range(0, len(prints), _ROWS):
            near = np.bitwise_count(prints[i:i + _ROWS, None] ^ prints[None, :]) <= radius
            lower[i:i + _ROWS] = np.where(near, label[None, :], len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _links_in_buckets(radius: int):
    def run(batches):
        for batch in batches:
            left, right = [], []
            for bucket in batch["members"]:
                prints = bucket.values.to_numpy().view(np.uint64)
                roots = prints[_roots(prints, radius)]
                left.append(prints[roots != prints])
                right.append(roots[roots != prints])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], names=["a", "b"])

    return run


def _centres(radius: int):
    """Every value within ``ceil(radius / 2)`` bits of a fingerprint, marked near if within ``floor(radius / 2)``."""
    near = [sum(1 << b for b in bits) for r in range(radius // 2 + 1) for bits in combinations(range(BITS), r)]
    far = [sum(1 << b for b in bits) for r in range(radius // 2 + 1, (radius + 1) // 2 + 1)
           for bits in combinations(range(BITS), r)]
    flips = np.array(near + far, np.uint64).view(np.int64)
    is_near = np.arange(len(flips)) < len(near)

    def run(batches):
        for batch in batches:
            for table, fingerprint_ in zip(batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()):
                free = (flips & table) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fingerprint_ ^ flips[free]), pa.array(np.full(free.sum(), fingerprint_)), pa.array(is_near[free])],
                    names=["centre", "fingerprint", "near"])

    return run


def near_links(prints: DataFrame, radius: int = 3, direct: int = 1 << 15) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join the same groups as all pairs within ``radius`` do.

    Buckets of up to ``direct`` fingerprints are compared in one task, which
    returns a spanning tree of each group.  In a larger bucket, fingerprints
    meet at values halfway between them instead: if one lies within
    ``radius // 2`` bits of such a value, all that lie within the rest of the
    radius are its neighbours.  No more than a ball's volume can meet at a
    value, so no group grows with the data.
    """
    masks = F.explode(F.array(*(F.lit(mask) for mask in covering_masks(radius))))
    buckets = prints.select("fingerprint", masks.alias("mask")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    scratch = Scratch(prints.sparkSession, "simhash")
    sizes = scratch.store(buckets.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    small = (buckets.join(sizes.where(F.col("n") <= direct), ["mask", "key"]).groupBy("mask", "key")
             .agg(F.sort_array(F.collect_list("fingerprint")).alias("members")).select("members")
             .mapInArrow(_links_in_buckets(radius), "a long, b long"))
    large = (buckets.join(sizes.where(F.col("n") > direct), ["mask", "key"]).select("mask", "fingerprint")
             .mapInArrow(_centres(radius), "centre long, fingerprint long, near boolean")
             .groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("b"),
                                    F.collect_set("fingerprint").alias("members"))
             .where("b is not null").select(F.explode("members").alias("a"), "b").where("a <> b"))
    return small.unionByName(large).distinct()


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Texts without
    words share fingerprint 0.  Equal fingerprints are compared once.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.store(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = scratch.store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = scratch.store(near_links(prints.select("fingerprint"), radius), "links")
    linked = connected_components(links)
    roots = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = scratch.store(roots.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
