"""A prefix tree over ordered sets that finds sets with enough overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class SetTree:
    """Links sets whose Jaccard similarity is at least 3/4.

    Sets are stored as paths of their members in one global order. A query walks
    down the tree with the overlap so far, which all sets below a node share,
    and turns back where even the longest rest cannot reach the overlap needed.

    With ``sizes``, ``sets`` hold only the first members of larger sets in an order
    common to all. Links are then the pairs that these members leave possible.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray | None = None) -> None:
        held = np.array([len(s) for s in sets], dtype=np.int64)
        self.sizes = held if sizes is None else sizes
        # Of two sets, the one whose first members end earlier shares at most these and its unseen members.
        self.unseen = self.sizes - held
        values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[places] > 1  # a member of one set only never overlaps
        cuts = np.cumsum(held)[:-1]
        self.paths = [p[k] for p, k in zip(np.split(places, cuts), np.split(shared, cuts), strict=True)]
        self.members = len(values)
        self.order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        self.rank = np.argsort(self.order)
        self.nodes: list[tuple] = []
        self._grow()

    def _grow(self) -> None:
        """A node: members on its edge, first and last leaf, leaves that end here, least size, longest rest, most unseen, children."""
        paths = [self.paths[i] for i in self.order]
        sizes, unseen, lengths = self.sizes[self.order], self.unseen[self.order], np.array([len(p) for p in paths])
        todo = [(0, len(paths), 0, None)]
        while todo:
            low, high, depth, parent = todo.pop()
            first, last = paths[low][depth:], paths[high - 1][depth:]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[:n] != last[:n])
            end = depth + (int(differ[0]) if len(differ) else n)
            own = low + int((lengths[low:high] == end).sum())
            node = (paths[low][depth:end], low, high, own, int(sizes[low:high].min()),
                    int((lengths[low:high] - end).max()), int(unseen[low:high].max()), [])
            self.nodes.append(node)
            if parent is not None:
                parent[-1].append(node)
            if own < high:
                heads = np.array([paths[k][end] for k in range(own, high)])
                starts = [own, *(own + 1 + np.flatnonzero(np.diff(heads))), high]
                todo += [(int(a), int(b), end, node) for a, b in zip(starts, starts[1:], strict=False)]

    def links(self, queries: list[int] | None = None) -> Iterator[tuple[int, int]]:
        """Links that join all sets which ``queries`` (by default every set) are similar to.

        Sets that are already joined are not compared again, so the links form
        a forest: they give the components, not every pair.
        """
        joined = np.arange(len(self.order))  # by leaf
        open_ = np.ones(len(self.order), dtype=bool)
        has = np.zeros(self.members, dtype=bool)
        for q in range(len(self.order)) if queries is None else queries:
            me, path, size, hidden = self.rank[q], self.paths[q], int(self.sizes[q]), int(self.unseen[q])
            open_[me] = False
            has[path] = True
            todo = [(self.nodes[0], 0)]
            while todo:
                (edge, low, high, own, least, rest, most, children), overlap = todo.pop()
                if not (open_[low:high] & (joined[low:high] != joined[me])).any():
                    continue
                overlap += int(has[edge].sum())
                mine = len(path) - int(np.searchsorted(path, edge[-1], side="right")) if len(edge) else len(path)
                if 7 * (overlap + min(rest, mine) + max(hidden, most)) < 3 * (size + least):
                    continue
                for leaf in range(low, own):
                    other = self.order[leaf]
                    theirs = int(self.sizes[other])
                    possible = min(overlap + max(hidden, int(self.unseen[other])), size, theirs)
                    if open_[leaf] and joined[leaf] != joined[me] and 7 * possible >= 3 * (size + theirs):
                        joined[joined == joined[leaf]] = joined[me]
                        yield q, other
                todo += [(child, overlap) for child in children]
            has[path] = False
