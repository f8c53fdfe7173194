"""Rules written as regular expressions, turned into patterns for the automaton.

Python's own parser reads the text.  What an automaton can express is
supported: characters, sets, ``|``, groups, repetition and the ``i`` flag for
A-Z.  Classes such as ``\\w`` name ASCII characters only.  Anchors, references
and look-around raise ``ValueError``.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

from .automaton import alt, chars, repeat, seq

_ASCII = frozenset(range(128))
_CLASSES = {
    op.CATEGORY_DIGIT: r"\d", op.CATEGORY_NOT_DIGIT: r"\D", op.CATEGORY_SPACE: r"\s",
    op.CATEGORY_NOT_SPACE: r"\S", op.CATEGORY_WORD: r"\w", op.CATEGORY_NOT_WORD: r"\W",
}
_TAIL = chars(range(0x80, 0xC0))
# Any character beyond ASCII, as UTF-8 writes it.
_BEYOND = alt(seq(chars(range(0xC2, 0xE0)), _TAIL), seq(chars(range(0xE0, 0xF0)), _TAIL, _TAIL),
              seq(chars(range(0xF0, 0xF5)), _TAIL, _TAIL, _TAIL))


def _other_case(members: set[int], any_case: bool) -> set[int]:
    return {ord(chr(c).swapcase()) for c in members if c < 128} if any_case else set()


def _one_of(members: set[int], any_case: bool, beyond: bool = False) -> tuple:
    """One character out of some code points and, with ``beyond``, all those beyond ASCII."""
    plain = (members | _other_case(members, any_case)) & _ASCII
    others = [_BEYOND] if beyond else [seq(*(chars({byte}) for byte in chr(c).encode())) for c in sorted(members - _ASCII)]
    return alt(chars(plain), *others)


def _all_but(members: set[int], any_case: bool, beyond: bool = False) -> tuple:
    if members - _ASCII:
        raise ValueError("a negated set can only name ASCII characters")
    return _one_of(set(_ASCII - members - _other_case(members, any_case)), False, not beyond)


def _members(items: list) -> tuple[set[int], bool]:
    """The code points that a set names, and whether a class such as ``\\W`` adds those beyond ASCII."""
    found, beyond = set(), False
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is op.CATEGORY:
            found.update(c for c in _ASCII if re.match(_CLASSES[value], chr(c), re.ASCII))
            beyond = beyond or _CLASSES[value].isupper()
        else:
            raise ValueError(f"unsupported in a set: {kind}")
    return found, beyond


def _sequence(items, any_case: bool) -> tuple:
    return seq(*(_pattern(kind, value, any_case) for kind, value in items))


def _pattern(kind, value, any_case: bool) -> tuple:
    if kind is op.LITERAL:
        return _one_of({value}, any_case)
    if kind is op.NOT_LITERAL:
        return _all_but({value}, any_case)
    if kind is op.ANY:
        return _all_but({ord("\n")}, False)
    if kind is op.IN:
        negated = value[0][0] is op.NEGATE
        members, beyond = _members(value[negated:])
        return (_all_but if negated else _one_of)(members, any_case, beyond)
    if kind is op.BRANCH:
        return alt(*(_sequence(branch, any_case) for branch in value[1]))
    if kind is op.SUBPATTERN:
        _, added, removed, inner = value
        return _sequence(inner, (any_case or bool(added & re.IGNORECASE)) and not removed & re.IGNORECASE)
    if kind is op.MAX_REPEAT:
        least, most, inner = value
        return repeat(_sequence(inner, any_case), least, None if most is op.MAXREPEAT else most)
    raise ValueError(f"a rule cannot use {kind}")


def parse_rule(text: str) -> tuple:
    """The pattern of a regular expression; it must not match empty text."""
    parsed = _parser.parse(text)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"the rule {text!r} matches empty text")
    return _sequence(parsed, bool(parsed.state.flags & re.IGNORECASE))
