"""Shortest-path searches within one graph, from many of its vertices at once.

All searches of a batch advance by one step together.  What they reached is kept as flat
positions, one range of positions for each source, so a step is a few array operations.
Memory is bounded by ``STATE``, whatever the number of sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Positions that the searches of one batch share; small enough to stay in a processor's cache.
STATE = 500_000


@dataclass
class Links:
    """Arcs of a graph whose vertices are numbered from 0: those of ``v`` lead to ``near[starts[v]:][:degree[v]]``."""

    starts: np.ndarray
    degree: np.ndarray
    near: np.ndarray

    @staticmethod
    def of(src: np.ndarray, dst: np.ndarray, n: int) -> Links:
        degree = np.bincount(src, minlength=n)
        return Links(np.cumsum(degree) - degree, degree, dst[np.argsort(src * n + dst)])


def dependencies(links: Links, weight: np.ndarray, sources: np.ndarray, k: int | None) -> np.ndarray:
    """For every vertex, the sum over ``sources`` of the share of shortest paths that pass it (Brandes' accumulation).

    Only ends within ``k`` steps of a source count, all if it is None.  A path between two
    vertices counts as often as the product of their ``weight`` says.
    """
    n = len(weight)
    scores = np.zeros(n)
    each = min(max(STATE // n, 1), len(sources)) if n else 0
    slot = np.full(each * n, -1)
    for at in range(0, len(sources), each or 1):
        vertex = sources[at : at + each]
        own = weight[vertex]
        front, sigma = np.arange(len(vertex)) * n + vertex, np.ones(len(vertex))
        slot[front] = 0
        levels, steps = [(front, vertex, sigma)], []
        while len(front) and (k is None or len(steps) < k):
            degree = links.degree[vertex]
            parent = np.repeat(np.arange(len(front)), degree)
            to = links.near[(links.starts[vertex] - np.cumsum(degree) + degree)[parent] + np.arange(len(parent))]
            place = (front - vertex)[parent] + to
            new = np.flatnonzero(slot[place] < 0)
            parent, to, place = parent[new], to[new], place[new]
            # Of several arcs to one place, the one that was written last brings it into the next level.
            order = np.arange(len(place))
            slot[place] = order
            kept = np.flatnonzero(slot[place] == order)
            front, vertex = place[kept], to[kept]
            slot[front] = np.arange(len(front))
            child = slot[place]
            sigma = np.bincount(child, sigma[parent], len(front))
            levels.append((front, vertex, sigma))
            steps.append((parent, child))

        delta, passed = np.zeros(len(front)), []
        for (front, vertex, sigma), (_, _, before), (parent, child) in zip(levels[:0:-1], levels[-2::-1], steps[::-1]):
            passed.append(delta)
            share = (own[front // n] * weight[vertex] + delta) / sigma
            delta = before * np.bincount(parent, share[child], len(before))
        if passed:
            scores += np.bincount(np.concatenate([level[1] for level in levels[:0:-1]]), np.concatenate(passed), n)
        slot[np.concatenate([level[0] for level in levels])] = -1
    return scores


def folded(links: Links) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folds the tree parts of an undirected graph; see ``tree_folding``.

    Returns for every vertex the number of neighbours left, of vertices folded in behind it, and the sum of their branches' squared sizes.
    """
    n = len(links.degree)
    degree, behind, squares = links.degree.copy(), np.zeros(n), np.zeros(n)
    near = np.zeros(n, np.int64)
    np.bitwise_xor.at(near, np.repeat(np.arange(n), degree), links.near)
    leaves = np.flatnonzero(degree == 1)
    while len(leaves):
        onto, size = near[leaves], behind[leaves] + 1
        # Two leaves that are each other's only neighbour are both folded, into nothing.
        some = degree[onto] > 1
        degree[leaves] = 0
        leaves, onto, size = leaves[some], onto[some], size[some]
        np.subtract.at(degree, onto, 1)
        np.bitwise_xor.at(near, onto, leaves)
        np.add.at(behind, onto, size)
        np.add.at(squares, onto, size * size)
        onto = np.unique(onto)
        leaves = onto[degree[onto] == 1]
    return degree, behind, squares


def components(links: Links) -> np.ndarray:
    """For every vertex of an undirected graph, the smallest one in its component."""
    n = len(links.degree)
    label, src = np.arange(n), np.repeat(np.arange(n), links.degree)
    while True:
        lower = label.copy()
        np.minimum.at(lower, label[src], label[links.near])
        while not np.array_equal(further := lower[lower], lower):
            lower = further
        if np.array_equal(lower, label):
            return label
        label = lower
