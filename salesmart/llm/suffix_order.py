"""Suffixes of many strings in sorted order, built column by column.

Each round puts one more symbol in front of every string.  The symbols that
precede the sorted suffixes are the collection's Burrows-Wheeler transform, and
a stable sort by them gives the order of all suffixes one symbol longer.  So a
round is one pass over the transform, and no two suffixes are ever compared.
"""

from __future__ import annotations

import numpy as np


def join_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings in one array with a free byte after each, and where each one begins and ends."""
    data = np.frombuffer(b"\0".join([*strings, b"\0" * 8]), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int32, len(strings))
    ends = np.cumsum(sizes + 1, dtype=np.int32) - 1
    return data, ends - sizes, ends


def sorted_suffixes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each suffix of the joined strings starts, in sorted order.

    The empty suffixes come first.  Equal suffixes stand in the order of their
    strings.
    """
    whole = np.zeros(len(data), bool)
    whole[begins] = True
    suffixes = ends
    for _ in range(int((ends - begins).max(initial=0))):
        before = suffixes[~whole[suffixes]] - 1
        suffixes = np.concatenate([ends, before[np.argsort(data[before], kind="stable")]])
    return suffixes


def same_prefix(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` (8 or more) bytes with the one before it."""
    words, step = data.astype(np.uint64), 1
    while step < 8:
        words = words[:-step] | words[step:] << np.uint64(8 * step)
        step *= 2
    same = np.ones(len(suffixes), bool)
    same[:1] = False
    for offset in [*range(0, length - 8, 8), length - 8]:
        word = words[suffixes + offset]
        same[1:] &= word[1:] == word[:-1]
    return same
