"""The trie of conversations: one node for each distinct sequence of opening turns.

Every opening has a digest that continues the digest of the opening one turn
shorter.  Nodes that more conversations share than ``limit`` are few, at most
the number of turns divided by ``limit``, and form the top of the trie.  What
hangs below them are subtrees of at most ``limit`` conversations each, dealt
out to tasks by their first digest.  A task gives each distinct digest a slot
by a minimal perfect hash and keeps the subtrees as flat arrays: counts are
scattered into the slots, and sums run up through the parents' slots, deepest
nodes first.  The top of the trie takes in the sums of its subtrees the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.workspace import Scratch

from .perfect_hash import PerfectHash, mix

WIDTH = 16  # bytes of a digest
_ROOT = b""
_NOTHING = hashlib.sha256().hexdigest()
_PATH = "conv_id long, path binary, words array<long>"
_WORDS = pa.list_(pa.int64())
_NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_TURNS_AT_ONCE = 200_000


def _rows(batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows, fields: list[tuple[str, pa.DataType]], most: int = 10_000) -> Iterator[pa.RecordBatch]:
    schema, held = pa.schema(fields), []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == most:
            yield batch()
            held = []
    if held:
        yield batch()


def _paths(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """Per conversation, the digests of its openings and the words of its turns, as flat arrays.  No text is shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
        F.unhex(F.md5(content.cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if everyone is not None:
        absent = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]]
        rows = rows.unionByName(
            everyone.where("conv_id is not null").select(F.col("conv_id").cast("long"), *absent).distinct())

    def run(batches):
        def paths():
            for conversation, its_turns in groupby(_rows(batches), itemgetter(0)):
                opening, path, words = _ROOT, [], []
                for _, _, _, digest, count in its_turns:
                    if digest is not None:
                        opening = hashlib.blake2b(opening + digest, digest_size=WIDTH).digest()
                        path.append(opening)
                        words.append(count)
                yield conversation, b"".join(path), words

        yield from _batches(paths(), [("conv_id", pa.int64()), ("path", pa.binary()), ("words", _WORDS)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.mapInArrow(run, _PATH)


def _shared_nodes(paths: DataFrame, limit: int) -> list[tuple]:
    """Nodes of more than ``limit`` conversations: digest, depth, parent's digest, members, smallest one, words."""
    nodes = paths.select("conv_id", "path", F.posexplode("words").alias("at", "words"))
    digest = F.substring("path", F.col("at") * WIDTH + 1, F.lit(WIDTH))
    before = F.when(F.col("at") > 0, F.substring("path", F.col("at") * WIDTH + 1 - WIDTH, F.lit(WIDTH))).otherwise(F.lit(b""))
    counted = nodes.select(digest.alias("node"), before.alias("parent"), "at", "words", "conv_id").groupBy(
        "node", "parent", "at", "words").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    return [(bytes(r["node"]), r["at"] + 1, bytes(r["parent"]), r["n"], r["first"], r["words"])
            for r in counted.where(F.col("n") > limit).collect()]


def slots(digests: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of distinct digests (rows of two 64-bit integers), and the slot of each row's digest.

    Slots follow from half of the digest; the other half is checked, and the
    halves are mixed anew in the rare case that different ones share a slot.
    """
    for seed in range(1, 65):
        keys = digests[:, 0] ^ mix(digests[:, 1], seed)
        distinct = np.unique(keys)
        slot = PerfectHash.build(distinct.view(np.int64))(keys.view(np.int64))
        check = np.empty((len(distinct), 2), np.uint64)
        check[slot] = digests
        if (check[slot] == digests).all():
            return len(distinct), slot
    raise ValueError("digests cannot be told apart")


def sum_upwards(depth: np.ndarray, parent: np.ndarray, *values: np.ndarray) -> None:
    """Add to each node the values of all nodes below it, in place; ``parent`` is -1 where there is none."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for value in values:
            np.add.at(value, parent[level], value[level])


def _joined_sha256(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _node_table(group: list[tuple]) -> Iterator[tuple]:
    """The nodes of whole subtrees, from their conversations in the order of ``top`` and id.

    Each conversation has ``top``, its parent's digest and smallest member, the
    depth above ``top``, its id, its digests and its words from ``top`` on.
    """
    lengths = np.array([len(row[5]) // WIDTH for row in group])
    digests = np.frombuffer(b"".join(row[5] for row in group), "<u8").reshape(-1, 2)
    n, slot = slots(digests)
    starts = np.cumsum(lengths) - lengths
    ends = starts + lengths - 1

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.empty(n, np.int64)
        out[slot[::-1]] = values[::-1]  # the first row of a node is its smallest member's
        return out

    before = np.concatenate([[-1], slot[:-1]])
    before[starts] = -1
    conversation = scattered(np.repeat([row[4] for row in group], lengths))
    above = np.repeat([row[3] for row in group], lengths)
    depth = scattered(above + 1 + np.arange(len(slot)) - np.repeat(starts, lengths))
    parent, words = scattered(before), scattered(np.concatenate([row[6] for row in group]))
    members = np.bincount(slot, minlength=n)
    children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * words
    sum_upwards(depth, parent, leaves, saved)

    last = slot[ends]
    order = np.argsort(last, kind="stable")
    digest_of = {}
    for some in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        digest_of[int(last[some[0]])] = _joined_sha256(group[i][4] for i in some)
    hangs_from = {int(slot[s]): (row[1], row[2]) for s, row in zip(starts.tolist(), group)}
    over = np.where(parent >= 0, conversation[parent], 0).tolist()
    columns = [a.tolist() for a in (conversation, depth, members, children, leaves, saved)]
    for i, (first, level, count, below, ending, tokens) in enumerate(zip(*columns)):
        under, above_first = hangs_from.get(i, (None, over[i]))
        yield first, level, above_first, count, below, ending, tokens, digest_of.get(i, _NOTHING), under


def _top_rows(top: list[tuple], ending: dict[bytes, str], hanging: dict[bytes, tuple]) -> list[tuple]:
    """The nodes shared by many, in the order of depth, with the sums of the subtrees that hang from them."""
    place = {node: i for i, (node, *_) in enumerate(top)}
    depth = np.array([level for _, level, *_ in top])
    parent = np.array([-1 if over is None else place[over] for _, _, over, *_ in top])
    members, smallest, words = np.array([row[3:] for row in top], np.int64).T
    hangs = np.array([hanging.get(node, (0, 0, 0)) for node, *_ in top], np.int64)
    children = hangs[:, 0] + np.bincount(parent[parent >= 0], minlength=len(top))
    leaves, saved = hangs[:, 1] + (children == 0), hangs[:, 2] + (members - 1) * words
    sum_upwards(depth, parent, leaves, saved)
    columns = [a.tolist() for a in (smallest, depth, np.where(parent >= 0, smallest[parent], -1), members, children, leaves, saved)]
    return [(first, level, over if level else None, *rest, ending.get(top[i][0], _NOTHING))
            for i, (first, level, over, *rest) in enumerate(zip(*columns))]


def conversation_trie(turns: DataFrame, everyone: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns stand in
    the order of ``turn``, NULLs first, then of role and a digest of the
    content.  NULL roles and texts count as empty ones.  Turns without a
    ``conv_id`` are left out.  ``everyone`` may name (``conv_id``) conversations
    that have no turns: they belong to the empty opening.  Without any
    conversation there are no rows.

    A node is named by ``conv_id``, its smallest member, and ``depth``.
    ``n_leaves`` and ``saved_tokens``, the words that need not be processed
    again if every opening is processed once, cover the node and all below it.
    ``ends_sha256`` is over the ascending, comma-joined ids of the
    conversations that end at the node.

    Each task holds subtrees of ``limit`` conversations or a little more; unless
    given, that is the square root of the number of turns, 1,000 at least.  The
    nodes above them, which the driver sums up, are then as few.
    """
    spark, scratch = turns.sparkSession, Scratch(turns.sparkSession, "conversation-trie")
    paths = scratch.store(_paths(turns, everyone), "paths")
    total = paths.agg(F.count(F.lit(1)), F.min("conv_id"), F.sum(F.octet_length("path") / WIDTH)).first()
    ddl = ", ".join(f"{name} long" for name in _NODE) + ", ends_sha256 string"
    if not total[0]:
        return spark.createDataFrame([], ddl)
    limit = limit or max(1_000, isqrt(int(total[2])))
    top = sorted([(_ROOT, 0, None, total[0], total[1], 0), *_shared_nodes(paths, limit)], key=itemgetter(1, 0))
    smallest = {node: first for node, _, _, _, first, _ in top}

    def split(batches):
        """Where each conversation leaves the top of the trie, and the rest of its path from there."""
        def rows():
            for conversation, path, words in _rows(batches):
                node, at = _ROOT, 0
                while at < len(path) and path[at:at + WIDTH] in smallest:
                    node, at = path[at:at + WIDTH], at + WIDTH
                yield path[at:at + WIDTH], node, smallest[node], at // WIDTH, conversation, path[at:], words[at // WIDTH:]

        yield from _batches(rows(), [
            ("top", pa.binary()), ("under", pa.binary()), ("first", pa.int64()), ("above", pa.int64()),
            ("conv_id", pa.int64()), ("path", pa.binary()), ("words", _WORDS)])

    parts = scratch.store(paths.mapInArrow(split, (
        "top binary, under binary, first long, above long, conv_id long, path binary, words array<long>")), "parts")

    def build(batches):
        def rows():
            held, size = [], 0
            for _, its_rows in groupby(_rows(batches), itemgetter(0)):
                if size > _TURNS_AT_ONCE:
                    yield from _node_table(held)
                    held, size = [], 0
                for row in its_rows:
                    held.append(row)
                    size += len(row[5]) // WIDTH
            if held:
                yield from _node_table(held)

        yield from _batches(rows(), [*((name, pa.int64()) for name in _NODE), ("ends_sha256", pa.string()), ("under", pa.binary())])

    def hash_ends(batches):
        def rows():
            for node, its_rows in groupby(_rows(batches), itemgetter(0)):
                digest, between = hashlib.sha256(), b""
                for _, conversation in its_rows:
                    digest.update(between + str(conversation).encode())
                    between = b","
                yield node, digest.hexdigest()

        yield from _batches(rows(), [("under", pa.binary()), ("ends_sha256", pa.string())])

    below = parts.where("octet_length(path) > 0").repartition("top").sortWithinPartitions("top", "conv_id")
    nodes = scratch.store(below.mapInArrow(build, ddl + ", under binary"), "nodes")
    ends = parts.where("octet_length(path) = 0").select("under", "conv_id").repartition("under").sortWithinPartitions("under", "conv_id")
    ending = {bytes(r[0]): r[1] for r in ends.mapInArrow(hash_ends, "under binary, ends_sha256 string").collect()}
    hanging = {bytes(r[0]): r[1:] for r in nodes.where("under is not null").groupBy("under").agg(
        F.count(F.lit(1)), F.sum("n_leaves"), F.sum("saved_tokens")).collect()}
    return nodes.drop("under").unionByName(spark.createDataFrame(_top_rows(top, ending, hanging), ddl))
