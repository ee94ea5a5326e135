"""Similar sets among many, found by walking a tree of signatures against itself.

A set of hashes is summed up by a bitmap with one bit per hash value.  Sorted sets
form the leaves of a tree whose nodes hold the OR of the bitmaps below them and the
range of the set sizes.  Two nodes are compared only while the bits they share leave
room for a pair of sets that is similar enough, so most of the tree is never opened.
Pairs of sets that survive are intersected exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14
LEADERS = 16


def similar(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members reach ``percent`` of their union."""
    return 100 * shared >= percent * (a + b - shared)


class Groups:
    """Disjoint groups of the numbers below ``n``; the smallest number names its group."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.parent[max(a, b)] = min(a, b)

    def names(self) -> np.ndarray:
        while (up := self.parent[self.parent] != self.parent).any():
            self.parent[up] = self.parent[self.parent[up]]
        return self.parent


@dataclass
class Level:
    """Nodes of one height: ``bits`` (OR of bitmaps), sizes from ``low`` to ``high``, most hashes that
    share a bit within one set, and the group of all sets below, or -1 where they differ."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hidden: np.ndarray
    group: np.ndarray

    def above(self) -> Level:
        at = np.arange(0, len(self.low), FANOUT)
        lowest, highest = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return Level(
            np.bitwise_or.reduceat(self.bits, at, axis=0),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.hidden, at),
            np.where(lowest == highest, lowest, -1),
        )

    def possible(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold a similar pair of sets that is not in one group yet."""
        keep = (self.group[i] != self.group[j]) | (self.group[i] < 0)
        keep &= 100 * np.minimum(self.high[i], self.high[j]) >= percent * np.maximum(self.low[i], self.low[j])
        at = np.flatnonzero(keep)
        i, j = i[at], j[at]
        most = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        most += np.minimum(self.hidden[i], self.hidden[j])
        keep[at] = similar(most, self.low[i], self.low[j], percent)
        return keep


def bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """One row of 64-bit words per set, some eight times as many bits as the median set has members."""
    width = int(np.clip(2 ** np.ceil(np.log2(8 * np.median(sizes) + 1)), 256, 16384))
    rows = []
    for first in range(0, len(sets), 1024):
        part = sets[first : first + 1024]
        flags = np.zeros((len(part), width), dtype=bool)
        flags[np.repeat(np.arange(len(part)), [len(s) for s in part]), np.concatenate(part) & np.uint64(width - 1)] = True
        rows.append(np.packbits(flags, axis=1).view(np.uint64))
    return np.concatenate(rows)


def _shared(one: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Members that each of the sets laid end to end in ``flat`` has in common with ``one``."""
    at = np.searchsorted(one, flat)
    at[at == len(one)] = 0
    return np.add.reduceat((one[at] == flat).astype(np.int64), starts)


def similar_groups(sets: list[np.ndarray], percent: int = 75) -> np.ndarray:
    """Group sets that are linked by chains of similar pairs; returns the smallest index of each set's group.

    ``sets`` are non-empty sorted arrays of distinct 64-bit hashes.  No link is lost: a
    pair is left out only if it is in one group already or cannot be similar.
    """
    n = len(sets)
    groups = Groups(n)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if n > FANOUT:
        # A large family of copies mostly resembles any one of its members: settle those first, so that
        # the tree has uniform nodes where they are.
        flat, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)[:-1]))
        leader = 0
        for _ in range(LEADERS):
            for i in np.flatnonzero(similar(_shared(sets[leader], flat, starts), sizes[leader], sizes, percent)):
                groups.join(leader, int(i))
            names = groups.names()
            alone = np.flatnonzero((np.bincount(names, minlength=n)[names] == 1) & (np.arange(n) > leader))
            if not len(alone):
                break
            leader = int(alone[0])
    names = groups.names().copy()
    order = np.lexsort((sizes, names))
    levels = [Level(bitmaps([sets[i] for i in order], sizes), sizes[order], sizes[order], sizes[order], names[order])]
    levels[0].hidden = levels[0].high - np.bitwise_count(levels[0].bits).sum(axis=1, dtype=np.int64)
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    top = np.arange(len(levels[-1].low))
    i, j = np.meshgrid(top, top, indexing="ij")
    todo = [(len(levels) - 1, i[i <= j], j[i <= j])]
    child = np.arange(FANOUT)
    while todo:
        height, i, j = todo.pop()
        if len(i) > PAIRS_AT_ONCE:
            todo += [(height, i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:])]
            i, j = i[:PAIRS_AT_ONCE], j[:PAIRS_AT_ONCE]
        if height == 0:
            now = groups.names()[order]
            apart = now[i] != now[j]
            i, j = i[apart], j[apart]
        keep = levels[height].possible(i, j, percent)
        i, j = i[keep], j[keep]
        if height:
            a = (i[:, None, None] * FANOUT + child[:, None]).repeat(FANOUT, axis=2).ravel()
            b = (j[:, None, None] * FANOUT + child[None, :]).repeat(FANOUT, axis=1).ravel()
            real = (a < b if height == 1 else a <= b) & (b < len(levels[height - 1].low)) & (a < len(levels[height - 1].low))
            if real.any():
                todo.append((height - 1, a[real], b[real]))
            continue
        for a, b in zip(order[i].tolist(), order[j].tolist()):
            if a != b and groups.find(a) != groups.find(b):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if similar(shared, len(sets[a]), len(sets[b]), percent):
                    groups.join(a, b)
    return groups.names()
