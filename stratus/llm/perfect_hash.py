"""A minimal perfect hash over 128-bit keys, with arrays it indexes."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

#: Bits of a level for each key that is left: more bits, fewer levels.
BITS_PER_KEY = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a well-known public finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)


class PerfectHash:
    """Maps n distinct keys one to one onto 0..n-1.

    Each level is a bit array. A key alone on its bit is settled there, keys
    that collide go to the next level, and a key's number is the count of set
    bits before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while len(high):
            if len(self.levels) == 100:
                raise ValueError("the keys are not distinct")
            size = BITS_PER_KEY * len(high) + 64
            at = _places(high, low, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(np.uint64)
            ranks = before + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, ranks))
            before = int(ranks[-1])
            high, low = high[~alone[at]], low[~alone[at]]

    def __call__(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; a foreign key gets some number or -1."""
        found, left = np.full(len(high), -1, dtype=np.int64), np.arange(len(high))
        for level, (size, words, ranks) in enumerate(self.levels):
            at = _places(high[left], low[left], level, size)
            word, bit = words[at >> np.uint64(6)], at & np.uint64(63)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (ranks[at >> np.uint64(6)] + below)[hit]
            left = left[~hit]
        return found


@dataclass
class LineShard:
    """One shard of the line index: a fingerprint, a count and the first document for each line."""

    slots: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineShard:
        slots = PerfectHash(high, low)
        order = np.argsort(slots(high, low))
        return cls(slots, low[order].astype(np.uint32), np.minimum(counts[order], 2**32 - 1).astype(np.uint32), owners[order])

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and first document of each line; count 0 for a line that the index does not hold."""
        at = self.slots(high, low)
        known = (at >= 0) & (self.fingerprints[at] == low.astype(np.uint32)) if len(self.fingerprints) else at > 0
        return np.where(known, self.counts[at], 0) if len(self.counts) else at * 0, self.owners[at]

    def to_bytes(self) -> bytes:
        return pickle.dumps(self, protocol=5)

    @staticmethod
    def from_bytes(blob: bytes) -> LineShard:
        return pickle.loads(blob)
