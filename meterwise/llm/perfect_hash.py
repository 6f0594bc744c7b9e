"""A minimal perfect hash over a set of 64-bit keys, with stored fingerprints.

Level by level, every key that lands alone in a bit array keeps that bit and
the others go on to the next array.  A key's slot is the number of set bits
before its own, so n keys fill the slots 0 to n-1 with about three bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterwise.llm.hashing import mix64

FINGERPRINT_SEED = 1_000


@dataclass
class PerfectHash:
    """``sizes``: bits of each level; ``words``: their bits; ``ranks``: set bits before each word."""

    sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys."""
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = 64 * (1 + 2 * len(rest) // 64)
            at = (mix64(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little"))
            rest = rest[~alone[at]]
        words = np.concatenate([*levels, np.zeros(0, np.uint8)]).view("<u8")
        ones = np.bitwise_count(words).astype(np.uint32)
        index = cls(np.array(sizes, "<u4"), words, (np.cumsum(ones) - ones).astype("<u4"), np.zeros(len(keys), "<u4"))
        index.fingerprints[index.slots(keys)] = cls.fingerprint(keys)
        return index

    @staticmethod
    def fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix64(keys, FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each indexed key; for other keys any slot, or -1."""
        slots, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = mix64(keys[left], level) % np.uint64(size)
            word = before + (at >> np.uint64(6)).astype(np.int64)
            bit = at & np.uint64(63)
            mine = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[left[mine]] = (self.ranks[word] + np.bitwise_count(below))[mine]
            left, before = left[~mine], before + size // 64
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the fingerprints show not to be indexed."""
        slots = self.slots(keys)
        if not len(self.fingerprints):
            return slots
        return np.where((slots >= 0) & (self.fingerprints[slots] == self.fingerprint(keys)), slots, -1)
