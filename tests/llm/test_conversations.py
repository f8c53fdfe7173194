"""Conversation repair and the prefix trie, against exhaustive searches in plain Python."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import prefix_trie, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, part int, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def least_repair(symbols) -> tuple[int, str]:
    """The cheapest edits by a search over all of them, in the order of cost and letters."""
    following, given = (2, 2, 3, 2), {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(symbols) and state in (0, 3):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        heapq.heappush(heap, (cost + 2, edits + "I", at, following[state]))
        if at < len(symbols):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if symbols[at] < 8:
                cut_off, initial = divmod(symbols[at], 4)
                heapq.heappush(heap, (cost + 2 + cut_off, edits + "R", at + 1, following[state]))
                if (state, initial) in given:
                    heapq.heappush(heap, (cost + cut_off, edits + "K", at + 1, given[state, initial]))


def test_block_tables_find_the_cheapest_repair():
    rng = random.Random(3)
    short = (s for n in range(4) for s in itertools.product(range(9), repeat=n))
    for symbols in [*short, *(rng.choices(range(9), k=rng.randint(4, 30)) for _ in range(2000))]:
        assert turn_repair.cheapest_edits(bytes(symbols)) == least_repair(symbols)


# Made-up turns for the test: good ones, then blank, repeated, broken off, mislabelled and missing ones.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "One."), (2, "user", "One."), (3, "assistant", " \n\t"), (7, "assistant", "Two. \n")],
    3: [(0, "system", "Alone.")],
    4: [(None, None, None), (5, "tool", "It says"), (5, "tool", "It says")],
    5: [(i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(300)],
}


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(c, *turn, 3, "x") for c, turns in CHATS.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_reported(spark, chats):
    everyone = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in turn_repair.report_repairs(chats, everyone).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (4, 1, 1, 0, 2, 6, "KDDK", sha("user:One.\nassistant:Two. \n")),
        3: (0, 0, 0, 0, 0, 3, "D", sha("")),
        4: (0, 1, 1, 1, 2, 9, "DDD", sha("")),
        5: (0, 0, 0, 0, 0, 0, "K" * 300, sha("\n".join(f"{r}:{t}" for _, r, t in CHATS[5]))),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_repaired_turns(chats):
    rows = turn_repair.repair_conversations(chats.where("conv_id in (2, 3) and turn is distinct from 7")).collect()
    assert sorted(map(tuple, rows)) == [(2, 0, "K", "user", "One."), (2, 1, "I", "assistant", "")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.report_repairs(none, none).collect() == []
    assert turn_repair.repair_conversations(none).collect() == []
    assert prefix_trie.conversation_trie(none, none).collect() == []


def all_nodes(chats: dict[int, list[tuple[str, str]]]) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(chat)
    leaves, saved, nodes = {}, {}, {}
    for opening in sorted(members, key=len, reverse=True):
        below, count = children[opening], len(members[opening])
        leaves[opening] = sum(leaves[c] for c in below) or 1
        saved[opening] = sum(saved[c] for c in below) + (
            (count - 1) * len(WORD.findall(opening[-1][1])) if opening else 0)
        ends = sorted(c for c in members[opening] if len(chats[c]) == len(opening))
        nodes[min(members[opening]), len(opening)] = (
            min(members[opening[:-1]]) if opening else None, count, len(below), leaves[opening], saved[opening],
            sha(",".join(map(str, ends))))
        if opening:
            children[opening[:-1]].append(opening)
    return nodes


@pytest.mark.parametrize("limit", [1, 7, None])
def test_trie_has_every_opening_once(spark, limit):
    rng = random.Random(8)
    # Made-up turns: few different ones, so that many conversations begin alike.
    says = [("user", "a b"), ("assistant", ""), ("", "ü\x0bü  c"), ("user", "a"), ("user a", "b")]
    chats = {c: rng.choices(says, k=rng.choice([0, 1, 2, 3, 9])) for c in range(-3, 200)}
    chats |= {c: chats[1] + [("user", str(i)) for i in range(400)] for c in (500, 501)}
    rows = [(c, i, role or None, text or None, 1, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's turn", 1, "x")]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in (*chats, *chats, None)], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), everyone, limit).collect()
    expected = all_nodes(chats)
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_slots_tell_digests_apart():
    digests = np.array([[1, 2], [1, 3], [1, 2], [5, 2]], np.uint64)
    count, slot = prefix_trie.slots(digests)
    assert count == 3 and slot[0] == slot[2] and len(set(slot.tolist())) == 3
