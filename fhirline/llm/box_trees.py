"""Nearest entries for many points at once, by comparing boxes of points with boxes of entries.

All arithmetic is in 64-bit integers, so the results are exact. Of entries equally near, the first wins.
"""

from __future__ import annotations

import numpy as np

#: A node of at most twice as many points is not split.
LEAF = 12


def borders(n: int, leaf: int) -> list[np.ndarray]:
    """Where the nodes of each level begin, and n: every node is halved until one would be below `leaf`."""
    levels = [np.array([0, n])]
    while np.diff(levels[-1]).min() >= 2 * leaf:
        old = levels[-1]
        new = np.empty(2 * len(old) - 1, np.int64)
        new[::2], new[1::2] = old, (old[:-1] + old[1:]) // 2
        levels.append(new)
    return levels


def tree_order(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order that puts the points of every node side by side; nodes are halved where they are widest."""
    order = np.arange(len(points))
    for starts in borders(len(points), leaf)[:-1]:
        placed = points[order]
        low, high = (f.reduceat(placed, starts[:-1]) for f in (np.minimum, np.maximum))
        sizes = np.diff(starts)
        widest = np.repeat((high - low).argmax(axis=1), sizes)
        order = order[np.lexsort((placed[np.arange(len(order)), widest], np.repeat(np.arange(len(sizes)), sizes)))]
    return order


class Boxes:
    """The nodes of a tree over points in tree order, level by level, with their boxes."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.starts = borders(len(points), leaf)
        if leaf == 1 and len(points) > len(self.starts[-1]) - 1:
            self.starts.append(np.arange(len(points) + 1))  # the last level has one point a node
        self.low = [np.minimum.reduceat(points, s[:-1]) for s in self.starts]
        self.high = [np.maximum.reduceat(points, s[:-1]) for s in self.starts]

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first child, number of children) of nodes of a level, in the next one."""
        first, last = (np.searchsorted(self.starts[level + 1], self.starts[level][nodes + i]) for i in (0, 1))
        return first, last - first


def squared(rows: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return np.einsum("ij,ij->i", rows, rows)


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which run, value) for the values first, first + 1, ... of every run."""
    run = np.repeat(np.arange(len(first)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[run]


def _not_beaten(low: np.ndarray, high: np.ndarray, entry: np.ndarray, node: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which entries are nearest to some point of their box, as far as the one nearest to its middle can tell.

    The difference between the squared distances to two entries is linear, so its greatest value in a
    box is at a corner.
    """
    off_middle = squared(2 * entry - low - high)
    best = np.flatnonzero(off_middle == np.repeat(np.minimum.reduceat(off_middle, node), size))
    champion = np.repeat(entry[best[np.searchsorted(best, node)]], size, axis=0)
    away = entry - champion
    corner = np.where(away > 0, high, low)
    return np.einsum("ij,ij->i", away, 2 * corner - entry - champion) >= 0


def nearest(points: np.ndarray, entries: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry of each point, sums, counts of the points of each entry) for points in tree order.

    Both trees are opened together. A pair of nodes is dropped when its boxes lie further apart than
    another box of entries reaches at most, or when another entry is nearer everywhere in the box.
    """
    place = tree_order(entries, 1)
    tree, other = Boxes(points, leaf), Boxes(entries[place], 1)
    totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    chosen = np.zeros(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level, depth = 0, 0
    while True:
        low, high = tree.low[level][a], tree.high[level][a]
        begin, end = other.low[depth][b], other.high[depth][b]
        node = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        size = np.diff(np.append(node, len(a)))
        if depth == len(other.starts) - 1:
            near = _not_beaten(low, high, begin, node, size)
        else:
            apart = np.maximum(np.maximum(begin - high, low - end), 0)
            limit = np.minimum.reduceat(squared(np.maximum(high - begin, end - low)), node)
            near = squared(apart) <= np.repeat(limit, size)
        a, b = a[near], b[near]
        if depth == len(other.starts) - 1:
            changes = np.concatenate([[True], a[1:] != a[:-1], [True]])
            alone = changes[:-1] & changes[1:]
            start, stop = (tree.starts[level][a[alone] + i] for i in (0, 1))
            entry = place[b[alone]]
            np.add.at(sums, entry, totals[stop] - totals[start])
            np.add.at(counts, entry, stop - start)
            run, point = _spread(start, stop - start)
            chosen[point] = entry[run]
            a, b = a[~alone], b[~alone]
            if not len(a) or level == len(tree.starts) - 1:
                break
        else:
            run, b = _spread(*other.children(depth, b))
            a, depth = a[run], depth + 1
        if level < len(tree.starts) - 1:
            # The children of a node each take all its entries, so pairs stay grouped by node.
            first, count = tree.children(level, a)
            run, child = _spread(first, count)
            order = np.argsort(child, kind="stable")
            a, b, level = child[order], b[run][order], level + 1
    if len(a):
        node = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        size = np.diff(np.append(node, len(a)))
        start, stop = (tree.starts[level][a[node] + i] for i in (0, 1))
        leaf_of, point = _spread(start, stop - start)
        columns, best = points[point].T.copy(), np.full(len(point), np.iinfo(np.int64).max)
        for turn in range(size.max()):  # a leaf with fewer entries left tries its last one again
            entry = place[b[node + np.minimum(turn, size - 1)]]
            away = [column - values[leaf_of] for column, values in zip(columns, entries[entry].T)]
            np.minimum(best, sum(x * x for x in away) * len(entries) + entry[leaf_of], out=best)
        best %= len(entries)
        chosen[point] = best
        np.add.at(sums, best, points[point])
        counts += np.bincount(best, minlength=len(entries))
    return chosen, sums, counts
