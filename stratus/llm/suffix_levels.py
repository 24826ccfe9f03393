"""Suffix arrays in levels that grow geometrically, and the long repeats they show."""

from __future__ import annotations

import numpy as np

from stratus.llm.rolling_hash import string_hashes

#: Pairs of strings whose bytes are compared at a time.
COMPARED_AT_A_TIME = 1 << 15


class SuffixLevels:
    """Finds strings of ``size`` bytes that start at more than one place, while texts arrive in batches.

    A batch gets a suffix array of its own, cut off at ``size`` bytes, and is
    scanned against each earlier level. Levels of about equal size are then
    merged, so there are only logarithmically many. Only equality matters here,
    so suffixes are ordered by a hash of their first ``size`` bytes instead of
    by the alphabet; the bytes themselves are compared where hashes are equal.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.text = b""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # hashes in rising order, and their places in the text
        self.starts: list[np.ndarray] = []  # by batch: places where a string starts
        self.repeated = np.zeros(0, dtype=bool)  # by place

    def _mark_equal(self, a: np.ndarray, b: np.ndarray) -> None:
        """Mark the pairs of places where the same string starts."""
        strings = np.ndarray((max(0, len(self.text) - self.size + 1),), f"S{self.size}", self.text, strides=(1,))
        for k in range(0, len(a), COMPARED_AT_A_TIME):
            one, other = a[k : k + COMPARED_AT_A_TIME], b[k : k + COMPARED_AT_A_TIME]
            same = strings[one] == strings[other]
            self.repeated[one[same]] = self.repeated[other[same]] = True

    def add(self, texts: list[bytes]) -> None:
        """Add a batch of texts; strings never cross from one text to the next."""
        ends = len(self.text) + np.cumsum([0, *map(len, texts)])
        self.text = b"".join([self.text, *texts])
        self.repeated = np.pad(self.repeated, (0, len(self.text) - len(self.repeated)))
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - self.size + 1) for a, b in zip(ends, ends[1:], strict=False))])
        self.starts.append(places)
        if not len(places):
            return
        hashes = np.concatenate([string_hashes(t, self.size) for t in texts])
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        same = np.flatnonzero(hashes[1:] == hashes[:-1])
        self._mark_equal(places[same], places[same + 1])
        for known, there in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            # Equal strings of one level have marked each other already.
            self._mark_equal(places[hit], there[at[hit]])
        self.levels.append((hashes, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (new, new_places), (old, old_places) = self.levels.pop(), self.levels.pop()
            at = np.searchsorted(old, new)
            self.levels.append((np.insert(old, at, new), np.insert(old_places, at, new_places)))

    def result(self) -> np.ndarray:
        """For every string so far, in the order of the texts, whether it starts elsewhere too."""
        return self.repeated[np.concatenate(self.starts)] if self.starts else self.repeated
