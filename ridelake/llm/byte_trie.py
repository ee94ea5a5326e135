"""A double-array trie over byte strings, built and walked with numpy.

A state is a slot of the arrays.  The child of state ``s`` for byte ``c`` is slot
``base[s] + c``, and is one only if ``check`` of that slot names ``s``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOT = 0


@dataclass
class Trie:
    base: np.ndarray
    check: np.ndarray
    key: np.ndarray  # number of the key that ends in a state, or -1

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance all states by one byte each: ``(positions that have a child, those children)``."""
        slots = self.base[states] + symbols
        alive = np.flatnonzero(self.check[slots] == states)
        return alive, slots[alive]

    def find(self, text: bytes, state: int = ROOT) -> int:
        """The state that ``text`` leads to, or -1."""
        for c in text:
            slot = int(self.base[state]) + c
            if self.check[slot] != state:
                return -1
            state = slot
        return state


def _edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the trie of sorted distinct keys: ``(parent of each node, its byte, node where each key ends)``.

    Node 0 is the root; nodes are numbered level by level, so siblings are neighbours.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    parents, symbols = [np.zeros(1, dtype=np.int32)], [np.zeros(1, dtype=np.uint8)]
    at, nodes = np.zeros(len(starts), dtype=np.int32), 1
    going = np.flatnonzero(lengths > 0)
    depth = 0
    while len(going):
        parent, symbol = at[going], data[starts[going] + depth]
        new = np.ones(len(going), dtype=bool)
        new[1:] = (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
        at[going] = nodes - 1 + np.cumsum(new)
        parents.append(parent[new])
        symbols.append(symbol[new])
        nodes += int(new.sum())
        depth += 1
        going = going[lengths[going] > depth]
    return np.concatenate(parents), np.concatenate(symbols), at


def build_trie(data: np.ndarray, offsets: np.ndarray) -> Trie:
    """The trie of the keys ``data[offsets[i]:offsets[i + 1]]``, which are distinct and sorted.

    States with several children look for a free place at random, those with the most
    first; states with one child then take the free slots that remain.
    """
    parent, symbol, ends = _edges(data, offsets)
    nodes = len(parent)
    children = np.bincount(parent[1:], minlength=nodes).astype(np.int32)
    first = np.cumsum(children, dtype=np.int32) - children + 1  # parents ascend, as levels do
    size = nodes + nodes // 8 + 512
    used = np.zeros(size, dtype=bool)
    used[ROOT] = True
    place = np.full(nodes, -1, dtype=np.int32)  # base of each node
    draw = np.random.default_rng(1)
    most = int(children.max(initial=0))
    while most > 1:
        least = most // 2 + 1
        waiting = np.flatnonzero((children >= least) & (children <= most))
        rounds = 0
        while len(waiting):
            if rounds >= 64:  # too crowded: give each its own new room
                base = len(used) + 256 * np.arange(len(waiting), dtype=np.int64)
                used = np.concatenate((used, np.zeros(256 * len(waiting), dtype=bool)))
            else:
                base = draw.integers(0, len(used) - 256, len(waiting))
            owner = np.repeat(np.arange(len(waiting)), children[waiting])
            within = np.arange(len(owner)) - np.repeat(np.cumsum(children[waiting]) - children[waiting], children[waiting])
            slots = base[owner] + symbol[first[waiting][owner] + within]
            _, once, times = np.unique(slots, return_index=True, return_counts=True)
            clash = used[slots]
            alone = np.zeros(len(slots), dtype=bool)
            alone[once] = True  # of several that want a slot, one may have it
            clash |= ~alone
            fits = np.bincount(owner[clash], minlength=len(waiting)) == 0
            place[waiting[fits]] = base[fits]
            used[slots[fits[owner]]] = True
            waiting = waiting[~fits]
            rounds += 1
        most = least - 1
    single = np.flatnonzero(children == 1)
    free = np.flatnonzero(~used[256:])[: len(single)] + 256  # so that no base is negative
    if len(free) < len(single):
        free = np.concatenate((free, len(used) + np.arange(len(single) - len(free))))
    place[single] = free - symbol[first[single]]
    del free, single, used, first, children
    slot = np.zeros(nodes, dtype=np.int32)
    slot[1:] = place[parent[1:]] + symbol[1:]
    size = int(max(slot.max(), place.max(initial=0))) + 257
    base, check, key = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
    base[slot] = np.maximum(place, 0)
    check[slot[1:]] = slot[parent[1:]]
    key[slot[ends]] = np.arange(len(ends))
    return Trie(base, check, key)
