"""Hashes of all byte strings of one length in a text, from running sums."""

from __future__ import annotations

import numpy as np

from stratus.llm.perfect_hash import mix

_BYTES = mix(np.arange(2001, 2257, dtype=np.uint64))
#: Odd, so that it has an inverse modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        size = max(n, 2 * len(_powers[base]), 1 << 16)
        _powers[base] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, base, np.uint64), dtype=np.uint64)])
    return _powers[base][:n]


def running_sums(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the bytes, and factors that make their differences independent of the place."""
    data = np.frombuffer(raw, dtype=np.uint8)
    return np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers_of(BASE, len(raw)), dtype=np.uint64)]), _powers_of(INVERSE, len(raw))


def string_hashes(raw: bytes, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on that has as many."""
    sums, back = running_sums(raw)
    n = max(0, len(raw) - size + 1)
    return mix((sums[size:] - sums[:n]) * back[:n]) if n else np.zeros(0, np.uint64)
