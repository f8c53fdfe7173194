"""One deterministic automaton for many byte patterns.

Patterns are trees built from :func:`chars`, :func:`text`, :func:`seq`,
:func:`alt` and :func:`repeat`.  They are compiled together by subset
construction and minimised.  Each state of the result knows every pattern that
ends there, so a single pass over the bytes finds the places of all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def chars(members: Iterable[int] | bytes) -> tuple:
    return "chars", frozenset(members)


def seq(*parts: tuple) -> tuple:
    return "seq", parts


def alt(*parts: tuple) -> tuple:
    return "alt", parts


def repeat(part: tuple, least: int = 0, most: int | None = None) -> tuple:
    """``part`` from ``least`` to ``most`` times; without ``most``, any number."""
    return "repeat", part, least, most


def text(word: bytes, any_case: bool = False) -> tuple:
    """The bytes of a word; with ``any_case``, A-Z and a-z are the same."""
    return seq(*(chars({b, ord(chr(b).swapcase())} if any_case and chr(b).isalpha() else {b}) for b in word))


def reverse(node: tuple) -> tuple:
    """The pattern of all matches read backwards."""
    kind = node[0]
    if kind == "seq":
        return "seq", tuple(map(reverse, reversed(node[1])))
    if kind == "alt":
        return "alt", tuple(map(reverse, node[1]))
    return node if kind == "chars" else ("repeat", reverse(node[1]), *node[2:])


class _States:
    """Nondeterministic states: free moves, and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[set[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def new(self) -> int:
        self.free.append(set())
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Append a pattern after ``start`` and return where it ends."""
        kind = node[0]
        if kind == "chars":
            end = self.new()
            inner = self.new()
            self.free[start].add(inner)
            self.moves[inner] = (node[1], end)
            return end
        if kind == "seq":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "alt":
            end = self.new()
            for part in node[1]:
                self.free[self.add(part, start)].add(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        end = self.new()
        self.free[start].add(end)
        if most is None:
            loop = self.new()
            self.free[start].add(loop)
            self.free[self.add(part, loop)].update((loop, end))
        else:
            for _ in range(most - least):
                start = self.add(part, start)
                self.free[start].add(end)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return frozenset(s for s in seen if self.moves[s] or s in self.ends)

    ends: dict[int, int] = {}


@dataclass(frozen=True)
class Automaton:
    """``classes`` maps a byte to its column, ``table[state][column]`` is the next state.

    State 0 is the start.  ``accepts[state]`` has bit p set if pattern p ends
    there.  ``dead`` is the state that nothing leaves, or -1.
    """

    classes: bytes
    table: list[list[int]]
    accepts: list[int]
    dead: int


def compile_patterns(patterns: list[tuple], anywhere: bool) -> Automaton:
    """Compile patterns that begin at the first byte or, with ``anywhere``, at any byte."""
    nfa = _States()
    root = nfa.new()
    nfa.ends = {nfa.add(pattern, root): 1 << i for i, pattern in enumerate(patterns)}
    first = nfa.closure([root])

    sets = {move[0] for move in nfa.moves if move}
    kinds: dict[frozenset, int] = {}
    classes = bytes(kinds.setdefault(frozenset(s for s in sets if byte in s), len(kinds)) for byte in range(256))
    sample = [classes.index(c) for c in range(len(kinds))]

    numbers, todo, rows = {first: 0}, [first], []
    for subset in todo:
        row = []
        for byte in sample:
            after = nfa.closure({nfa.moves[s][1] for s in subset if nfa.moves[s] and byte in nfa.moves[s][0]})
            if anywhere:
                after |= first
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = [sum({nfa.ends[s] for s in subset if s in nfa.ends}) for subset in todo]

    # States stay together as long as they accept alike and lead to states that are together.
    table = np.array(rows)
    alike: dict[int, int] = {}
    group = np.array([alike.setdefault(accepted, len(alike)) for accepted in accepts])
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    order = list(dict.fromkeys(group.tolist()))
    place = {g: i for i, g in enumerate(order)}
    member = [int(np.flatnonzero(group == g)[0]) for g in order]
    small = [[place[g] for g in group[table[m]].tolist()] for m in member]
    accepted = [accepts[m] for m in member]
    dead = next((i for i, row in enumerate(small) if not accepted[i] and set(row) == {i}), -1)
    return Automaton(classes, small, accepted, dead)
