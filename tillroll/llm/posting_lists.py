"""Which lists of an approximate nearest-neighbour index a vector belongs to or should search.

The centroids of the lists come from a sample, by splitting it in halves of equal size again and
again, so that the lists are about equally long. They form a graph in which each knows those next
to it. A search opens every centroid within a given ratio of the nearest distance found so far,
and looks at its neighbours, until none is left to open. The ratio is what prunes the lists: where
one list is much nearer than all others it alone is left, and where distances hardly differ many are.
A search that needs a number of vectors goes on to further lists until these hold as many.
"""

from __future__ import annotations

import math

import numpy as np

_NEIGHBOURS = 16
_AT_ONCE = 1 << 23  # numbers that a search holds


def _halved(x: np.ndarray, rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """``rows`` in ``parts`` of equal size, cut along the direction in which they differ most."""
    if parts == 1:
        return [rows]
    own = x[rows] - x[rows].mean(axis=0)
    direction = own[np.argmax((own * own).sum(axis=1))]
    for _ in range(6):  # power iteration
        direction = own.T @ (own @ direction)
        direction /= np.linalg.norm(direction) or 1.0
    left = parts // 2
    order = rows[np.argsort(own @ direction, kind="stable")]
    cut = len(rows) * left // parts
    return [*_halved(x, order[:cut], left), *_halved(x, order[cut:], parts - left)]


def centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """The means of ``lists`` parts of equal size, next to each other where their numbers are."""
    lists = max(1, min(lists, len(sample)))
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    return np.array([sample[part].mean(axis=0) for part in _halved(sample, np.arange(len(sample)), lists)])


class Graph:
    """A graph of the centroids whose numbers are in ``lists``."""

    def __init__(self, centroids: np.ndarray, lists: np.ndarray | None = None):
        self.lists = np.arange(len(centroids)) if lists is None else lists
        self.at = centroids[self.lists]
        count = len(self.at)
        squares = (self.at * self.at).sum(axis=1)
        near = min(_NEIGHBOURS, count)
        found = []
        for i in range(0, count, 1024):
            distances = squares - 2 * self.at[i : i + 1024] @ self.at.T
            found.append(np.argpartition(distances, near - 1, axis=1)[:, :near])
        # The next in order joins parts of the graph that would else be apart.
        self.links = np.concatenate([np.concatenate(found), (np.arange(count)[:, None] + 1) % count], axis=1)
        self.entries = np.arange(0, count, max(1, math.isqrt(count)))

    def within(self, x: np.ndarray, ratio: float, holds: np.ndarray | None = None, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for each row of ``x`` and the lists within ``ratio`` of its nearest, by row and distance.

        With ``holds``, the number of vectors of each list, further lists follow until a row has ``least``."""
        step = max(1, _AT_ONCE // self.at.size)
        rows, lists = [], []
        for i in range(0, len(x), step):
            part = x[i : i + step]
            row, near = self._within(part, ratio)
            if holds is not None:
                few = np.flatnonzero(np.bincount(row, holds[self.lists[near]], len(part)) < least)
                apart = (self.at * self.at).sum(axis=1) - 2 * part[few] @ self.at.T
                order = np.argsort(apart, axis=1, kind="stable")
                held = holds[self.lists[order]]
                more, place = np.nonzero(held.cumsum(axis=1) - held < least)
                kept = ~np.isin(row, few)
                row, near = np.r_[row[kept], few[more]], np.r_[near[kept], order[more, place]]
                order = np.argsort(row, kind="stable")
                row, near = row[order], near[order]
            rows.append(row + i)
            lists.append(self.lists[near])
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(lists or [np.zeros(0, int)])

    def _within(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.at)
        distances = np.full(len(x) * count, np.inf)
        opened = np.zeros(len(x) * count, bool)
        seen = (np.arange(len(x))[:, None] * count + self.entries).ravel()
        while seen.size:
            apart = x[seen // count] - self.at[seen % count]
            distances[seen] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            table = distances.reshape(len(x), count)
            near = (table <= ratio * table.min(axis=1, keepdims=True)).ravel()
            fresh = np.flatnonzero(near & ~opened)
            opened[fresh] = True
            reached = np.zeros(len(distances), bool)
            reached[(fresh // count * count)[:, None] + self.links[fresh % count]] = True
            seen = np.flatnonzero(reached & np.isinf(distances))
        found = np.flatnonzero(near)
        found = found[np.lexsort((distances[found], found // count))]
        return found // count, found % count
