"""Secrets in texts, found by one combined automaton in one pass over the bytes.

What counts as a secret is given as rules, each a regular expression.  The
usual ones are ``assign`` (a keyword such as ``password``, a colon or equals
sign, and a value of 6 or more characters), ``access`` (keys that begin with
``AKIA``) and ``hex`` (long lower-case hexadecimal strings).

The pass runs from the end of a text to its start, where the reversed patterns
end: at the first byte of a match.  Only there does a second automaton run
forward, to find the match's end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .automaton import compile_patterns, reverse
from .rule_text import parse_rule
from .storage import documents


@dataclass(frozen=True)
class Rule:
    """Text that ``pattern`` matches, as long as possible, is a secret of this kind.

    With ``secret``, only matches that begin like one of that pattern are; the
    others still take their text from later matches.
    """

    kind: str
    pattern: str
    secret: str | None = None


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
RULES = (Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"), Rule("access", "AKIA[A-Z0-9]{16,}"), Rule("hex", "[0-9a-f]{24,}"))
KINDS = tuple(rule.kind for rule in RULES)


@dataclass(frozen=True)
class Span:
    kind: int
    start: int
    end: int
    base: bool


class SecretScanner:
    """Finds spans in UTF-8 bytes.

    Base spans of a kind are its leftmost matches that do not overlap; an
    assignment with a short value is skipped together with its text.  A full
    assignment that begins in such skipped text is reported as an additional
    span, which a base span may overlap.
    """

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        patterns = [parse_rule(rule.pattern) for rule in rules]
        back = compile_patterns([reverse(p) for p in patterns], anywhere=True)
        self._starts, self._start_kinds, self._first_start, self._initial = _flatten(back)
        # Further patterns tell secrets from matches that are none.
        picky = [i for i, rule in enumerate(rules) if rule.secret is not None]
        self._secret_bits = [1 << len(rules) + picky.index(i) if i in picky else 0 for i in range(len(rules))]
        self._forward = compile_patterns(patterns + [parse_rule(rules[i].secret) for i in picky], anywhere=False)

    def _match(self, data: bytes, start: int, kind: int) -> tuple[int, bool]:
        """The end of the longest match of a kind from ``start``, and whether it is a secret."""
        machine, state, end, full = self._forward, 0, start, not self._secret_bits[kind]
        for i in range(start, len(data)):
            state = machine.table[state][machine.classes[data[i]]]
            if state == machine.dead:
                break
            accepted = machine.accepts[state]
            if accepted >> kind & 1:
                end = i + 1
                full = full or bool(accepted & self._secret_bits[kind])
        return end, full

    def scan(self, data: bytes) -> list[Span]:
        table, first, state, i, starts = self._starts, self._first_start, self._initial, len(data), []
        for byte in reversed(data):
            i -= 1
            state = table[state + byte]
            if state >= first:
                starts.append((i, state))
        kinds = range(len(self._secret_bits))
        spans, passed, reported = [], [0 for _ in kinds], [0 for _ in kinds]
        for start, state in reversed(starts):
            for kind in kinds:
                base = start >= passed[kind]
                # An added span takes no text from base ones, only from further added ones.
                if not self._start_kinds[state >> 8] >> kind & 1 or not base and start < reported[kind]:
                    continue
                end, full = self._match(data, start, kind)
                if base:
                    passed[kind] = end
                if full:
                    reported[kind] = end
                    spans.append(Span(kind, start, end, base))
        return spans


def _flatten(machine) -> tuple[list[int], list[int], int, int]:
    """One list indexed by 256 * state + byte, with the accepting states last."""
    order = sorted(range(len(machine.table)), key=lambda s: machine.accepts[s] > 0)
    place = {state: 256 * i for i, state in enumerate(order)}
    flat = [place[machine.table[state][c]] for state in order for c in machine.classes]
    plain = sum(not a for a in machine.accepts)
    return flat, [machine.accepts[state] for state in order], 256 * plain, place[0]


def _in_code_points(data: bytes, spans: list[Span]) -> list[Span]:
    if not spans or data.isascii():
        return spans
    octets = np.frombuffer(data, np.uint8)
    before = np.concatenate([[0], np.cumsum((octets & 0xC0) != 0x80)])
    return [Span(s.kind, int(before[s.start]), int(before[s.end]), s.base) for s in spans]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end (code points, end exclusive) and base.

    Spans are sorted by start, then by kind in the order of ``rules``.  Texts
    without secrets, empty and NULL ones included, have an empty list.
    """
    scanner = SecretScanner(rules)

    def run(batches):
        for batch in batches:
            found = []
            for value in batch["text"]:
                data = value.as_buffer().to_pybytes()
                spans = sorted(_in_code_points(data, scanner.scan(data)), key=lambda s: (s.start, s.kind))
                found.append([{"kind": rules[s.kind].kind, "start": s.start, "end": s.end, "base": s.base} for s in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _SPANS)], names=["doc_id", "spans"])

    return documents(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean>>")
