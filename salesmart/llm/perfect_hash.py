"""A minimal perfect hash: n keys to the numbers 0 to n - 1, without storing the keys.

Keys are thrown into a bit array of twice their number.  Those that land alone
are placed; the others go on to a smaller array.  A key's number is the count
of set bits before its own.  Foreign keys are told apart by fingerprints that
the caller stores at the numbers.
"""

from __future__ import annotations

import numpy as np

_SPARE = 2
_LEVELS = 64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys (the finaliser of splitmix64)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2 ** 64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """``sizes`` of the levels and their ``bits``, one after the other."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        # Set bits before each 64-bit word; a lookup counts within one word only.
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct 64-bit integers."""
        sizes, levels = [], []
        for level in range(_LEVELS):
            if not len(keys):
                break
            size = -(-_SPARE * len(keys) // 64) * 64
            place = (mix(keys, level + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        if len(keys):
            raise ValueError("keys are not distinct")
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for a key that was not built in."""
        number = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            bit = self.offsets[level] + (mix(keys[left], level + 1) % np.uint64(size)).astype(np.int64)
            word, inside = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            found = (word >> inside & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << inside) - np.uint64(1)))
            number[left[found]] = (self._before[bit >> 6] + below)[found]
            left = left[~found]
        return number
