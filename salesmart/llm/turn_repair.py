"""The cheapest repair of damaged conversations, as a list of edits per conversation.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, ending with an assistant.  Repairs keep,
relabel or delete turns and insert empty ones.  This is an edit distance to a
small automaton: for every place in a conversation there is one cost per
automaton state, that of repairing the rest from there.  Such cost vectors,
less their smallest entry, take only a few different values.  The tables
below hold, for every vector and every block of four turns, the vector in
front of the block, so that a conversation is solved by one lookup per block,
from its end to its start.  To trace the edits, each block is expanded into
single turns again, which settles ties exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
BLOCK = 4

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _ASSISTANT = 0, 3
_GIVEN = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NEXT = (2, 2, 3, 2)  # by a user or assistant turn, whichever may follow
_ROLE = ("user", "user", "assistant", "user")
_END = (0, 4, 2, 0)  # inserting what is missing after the last turn
# Symbols: the role's initial, then the same for texts that break off, then turns that must go.
_INITIALS = "sua-"
_MUST_GO = 8
_SYMBOLS = 9


def _edits(state: int, symbol: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """The letter, next state and total cost of each edit that uses up a turn, cheapest letters first."""
    yield "D", state, DELETE + after[state]
    if symbol != _MUST_GO:
        cut_off, initial = divmod(symbol, 4)
        kept = _GIVEN.get((state, _INITIALS[initial]))
        if kept is not None:
            yield "K", kept, cut_off * CUT_OFF + after[kept]
        yield "R", _NEXT[state], RELABEL + cut_off * CUT_OFF + after[_NEXT[state]]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs in front of a turn, given those behind it."""
    costs = [min(cost for _, _, cost in _edits(state, symbol, after)) for state in range(4)]
    for _ in range(3):  # insertions lead through three further states at most
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables:
    """Transitions between cost vectors, by turn and by block of turns."""

    def __init__(self):
        self.vectors, numbers = [_END], {_END: 0}
        turns = []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(_SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(cost - least for cost in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((numbers[costs], least))
            turns.append(row)
        self.turns = turns
        to, added = np.moveaxis(np.array(turns, np.int32), 2, 0)
        vector, cost = np.arange(len(turns))[:, None], np.zeros((len(turns), 1), np.int32)
        for _ in range(BLOCK):  # each pass puts one more turn in front of the block
            cost = (cost[:, None, :] + added[vector].transpose(0, 2, 1)).reshape(len(turns), -1)
            vector = to[vector].transpose(0, 2, 1).reshape(len(turns), -1)
        self.block_to, self.block_cost = vector.tolist(), cost.tolist()

    @lru_cache(maxsize=None)  # one entry per state, vector and symbol
    def step(self, state: int, vector: int, symbol: int) -> tuple[str, int]:
        """The edits up to and including the one that uses up a turn, least letters first; and the state then."""
        after, letters = self.vectors[vector], ""
        costs = _before(symbol, after)
        while True:
            edits = {letter: to for letter, to, cost in _edits(state, symbol, after) if cost == costs[state]}
            if "D" in edits:
                return letters + "D", edits["D"]
            if INSERT + costs[_NEXT[state]] == costs[state]:
                letters, state = letters + "I", _NEXT[state]
                continue
            letter = min(edits)
            return letters + letter, edits[letter]


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits: D, I, K and R for delete, insert, keep, relabel.

    Of several equally cheap lists of edits, the least in ASCII order counts.
    """
    known = tables()
    first = len(symbols) % BLOCK
    blocks = np.frombuffer(symbols, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64) @ (
        _SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
    vector, cost, behind = 0, 0, [0]
    for block in reversed(blocks.tolist()):
        cost += known.block_cost[vector][block]
        vector = known.block_to[vector][block]
        behind.append(vector)
    for symbol in reversed(symbols[:first]):
        vector, added = known.turns[vector][symbol]
        cost += added
    cost += known.vectors[vector][_START]
    state, edits, start = _START, [], 0
    for end in range(first, len(symbols) + 1, BLOCK):
        vector, inside = behind.pop(), []
        for symbol in reversed(symbols[start:end]):
            inside.append((vector, symbol))
            vector = known.turns[vector][symbol][0]
        for vector, symbol in reversed(inside):
            letters, state = known.step(state, vector, symbol)
            edits.append(letters)
        start = end
    edits.append("I" * (_END[state] // INSERT))
    return cost, "".join(edits)


class _Findings:
    """What the turns of one conversation, seen in order, say about it."""

    def __init__(self):
        self.symbols, self.seen = bytearray(), set()
        self.blank = self.duplicate = self.cut_off = self.illegal = self.numbers = 0
        self.first = self.last = None
        self.initial = ""

    def add(self, turn: int | None, initial: str, digest: int, blank: bool, cut_off: bool) -> None:
        if turn is not None:
            self.numbers += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if self.symbols:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        repeated = digest in self.seen
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.cut_off += cut_off and not repeated and not blank
        known = _INITIALS.find(initial) if initial in ("s", "u", "a") else 3
        self.symbols.append(_MUST_GO if blank or repeated else known + 4 * cut_off)

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers


def _repaired(edits: str, turns) -> Iterator[tuple[str, str, str]]:
    """Each turn of the repaired conversation: the edit that gave it, its role and its text."""
    state, turns = _START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = _GIVEN[state, role[0]]
        else:
            role, state = _ROLE[state], _NEXT[state]
        yield edit, role, text


def _ordered(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """Every turn twice, in order: all turns of a conversation without their texts, then all with them.

    A task thus knows the edits of a conversation before it sees the texts,
    and holds no more than one text at a time.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    visible = F.rtrim(text, F.lit(BLANKS))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("digest"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    parts = F.array(F.struct(F.lit(0).alias("part"), F.lit(None).cast("string").alias("text")),
                    F.struct(F.lit(1).alias("part"), F.col("text").alias("text")))
    rows = rows.withColumn("copy", F.explode(parts)).select(
        "conv_id", "copy.part", "turn", "role", "digest", "blank", "cut_off", "copy.text")
    if everyone is not None:
        absent = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]]
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("long"), F.lit(-1).alias("part"), *absent).distinct())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")


def _conversations(batches) -> Iterator[tuple[int | None, _Findings, int, str, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, findings, cost, edits and repaired turns, which must be read before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, its_rows in groupby(rows, itemgetter(0)):
        found, texts = _Findings(), iter(())
        for _, part, turn, role, digest, blank, cut_off, text in its_rows:
            if part == 0:
                found.add(turn, role[:1], digest, blank, cut_off)
            elif part == 1:
                texts = _texts((role, text), its_rows)
                break
        cost, edits = cheapest_edits(bytes(found.symbols))
        yield conversation, found, cost, edits, _repaired(edits, texts)


def _texts(first: tuple[str, str], rows) -> Iterator[tuple[str, str]]:
    yield first
    for row in rows:
        yield row[3], row[7]


def _batches(rows, schema: pa.Schema, most: int = 10_000, most_text: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last column is text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= most or size >= most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in
    the order of ``turn``, NULLs first, and of role and a hash of the text where
    that is equal.  NULL roles and texts count as empty ones, and turns without
    a ``conv_id`` form a conversation of their own.  Blank turns and repeats of
    an earlier one are always deleted.  A conversation of which nothing is left
    has no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        yield from _batches(((conversation, position, *turn) for conversation, _, _, _, repaired in _conversations(batches)
                             for position, turn in enumerate(repaired)), schema)

    return _ordered(turns, None).mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def report_repairs(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Per conversation, its faults, the cheapest repair and a SHA-256 of the repaired ``role:text`` lines.

    Turns are read as :func:`repair_conversations` does.  ``everyone`` may name
    (``conv_id``) conversations to report even if they have no turns.  ``gaps``
    counts missing turn numbers.  ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault, ``illegal`` neighbours whose roles cannot
    follow each other.  ``audit`` lists the edits, as in :func:`cheapest_edits`.

    A conversation is hashed in one piece, by one task that reads it as a
    stream.  That task keeps a few dozen bytes per turn.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts),
                        ("repaired_sha256", pa.string()), ("audit", pa.string())])

    def run(batches):
        def rows():
            for conversation, found, cost, edits, repaired in _conversations(batches):
                digest = hashlib.sha256()
                for position, (_, role, text) in enumerate(repaired):
                    digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
                yield (conversation, found.gaps, found.blank, found.duplicate, found.cut_off, found.illegal, cost,
                       digest.hexdigest(), edits)

        yield from _batches(rows(), schema)

    ddl = ", ".join(f"{name} long" for name in ("conv_id", *counts)) + ", repaired_sha256 string, audit string"
    return _ordered(turns, everyone).mapInArrow(run, ddl).select("conv_id", *counts, "audit", "repaired_sha256")
