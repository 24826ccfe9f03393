"""Hashes of word shingles, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

from stratus.llm.perfect_hash import mix

#: Odd multipliers that tell the places of a shingle's words apart.
_PLACES = mix(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)
_SECOND = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of ``text`` with A-Z lower-cased; words are runs of anything but ASCII white space."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * _PLACES[k]
    total = np.sort(mix(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def set_id(hashes: np.ndarray) -> bytes | None:
    """16 bytes that name a set of hashes; None for the empty set."""
    if not len(hashes):
        return None
    return np.array([mix(hashes).sum(dtype=np.uint64), mix(hashes ^ _SECOND).sum(dtype=np.uint64)]).tobytes()
