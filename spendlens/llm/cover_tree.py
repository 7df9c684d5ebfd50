"""Largest inner products within score windows, searched in a cover tree.

A largest inner product becomes a nearest neighbour once every vector x gets one more component,
``sqrt(M^2 - |x|^2)``, with M the largest length: all vectors then have length M.  The tree covers
them by balls whose radius halves from level to level.  A node knows its centre and its covering
radius, hence the largest angle between the two, and with it the highest and the lowest product that any of its
vectors can have with a query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass
class Searches:
    """Queries with the scores and labels they accept; ``k`` rows are wanted for each."""

    vectors: np.ndarray
    ids: np.ndarray  # rows with this id are left out
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class CoverTree:
    """Whole-number vectors with ids and labels, for exact searches by many queries at once."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf: int = 256, most_children: int = 32):
        squares = np.square(vectors.astype(np.float64)).sum(axis=1)
        self.length = float(np.sqrt(squares.max()))
        self.vectors, self.ids, self.labels, self.leaf = vectors, ids, labels, leaf
        full = np.column_stack([vectors, np.sqrt(np.maximum(0, self.length**2 - squares))]).astype(np.float64)
        self.centres, self.radii, self.children, self.members = [], [], [], []
        self._add(full, np.arange(len(ids)), most_children)

    def _add(self, full: np.ndarray, rows: np.ndarray, most_children: int) -> None:
        """Build the tree below ``rows``, level by level, without recursion."""
        waiting = [(rows, None)]
        while waiting:
            rows, parent = waiting.pop()
            far = np.sqrt(np.square(full[rows] - full[rows[0]]).sum(axis=1))
            node, radius = len(self.centres), float(far.max())
            self.centres.append(rows[0])
            self.radii.append(radius)
            self.children.append([])
            self.members.append(None)
            if parent is not None:
                self.children[parent].append(node)
            if len(rows) <= self.leaf:
                self.members[node] = rows[np.argsort(self.ids[rows], kind="stable")]
                continue
            # Balls of half the radius around vectors that no earlier ball covers.  What is spread too thinly
            # for balls is kept in leaves, whose own radii tell how far they reach.
            rest = rows
            for _ in range(most_children if radius else 0):
                near = np.square(full[rest] - full[rest[0]]).sum(axis=1) <= (radius / 2) ** 2
                if near.sum() >= self.leaf // 4:
                    waiting.append((rest[near], node))
                    rest = rest[~near]
                else:
                    rest = np.roll(rest, -max(1, len(rest) // most_children))
                if len(rest) <= self.leaf:
                    break
            waiting += [(rest[at:at + self.leaf], node) for at in range(0, len(rest), self.leaf)]

    def search(self, wanted: Searches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the search, id and score of its first ``k`` rows; higher scores first, then smaller ids.

        Nodes are visited in the order of the highest product they can hold.  A search skips a node that lies
        outside its window or cannot beat the rows it has; the vectors of the leaves left are compared in whole numbers.
        """
        q = wanted.vectors
        lengths = np.sqrt(np.square(q.astype(np.float64)).sum(axis=1))
        # Whole numbers below 2**24 are exact in single precision, in whatever order they are added.
        kind = np.float32 if self.length * lengths.max(initial=0) < 1 << 24 else np.float64
        q, points = q.astype(kind), self.vectors.astype(kind)
        scores = np.full((len(q), wanted.k), -np.inf)
        ids = np.full((len(q), wanted.k), np.iinfo(np.int64).max)
        order, slack = count(), 1e-6 * (1 + self.length * lengths)
        waiting: list[tuple] = []

        def offer(nodes: list[int], who: np.ndarray) -> None:
            """Put nodes in line for those of the searches ``who`` that they may serve."""
            reach = (self.length * lengths[who])[:, None]
            angle = np.arccos(np.clip((q[who] @ points[[self.centres[n] for n in nodes]].T) / np.maximum(reach, 1e-9), -1, 1))
            width = 2 * np.arcsin(np.minimum(1, np.array([self.radii[n] for n in nodes]) / max(2 * self.length, 1e-9)))
            above = reach * np.cos(np.maximum(0, angle - width)) + slack[who, None]
            below = reach * np.cos(np.minimum(np.pi, angle + width)) - slack[who, None]
            useful = (above >= np.maximum(wanted.low[who], scores[who, -1])[:, None]) & (below <= wanted.high[who, None])
            for k, node in enumerate(nodes):
                if useful[:, k].any():
                    some = useful[:, k]
                    heapq.heappush(waiting, (-above[some, k].max(), next(order), node, who[some], above[some, k]))

        offer([0], np.arange(len(q)))
        while waiting:
            _, _, node, who, above = heapq.heappop(waiting)
            who = who[above >= scores[who, -1]]
            if not len(who):
                continue
            if self.members[node] is None:
                offer(self.children[node], who)
                continue
            rows = self.members[node]
            product = q[who] @ points[rows].T
            fits = (product >= np.maximum(wanted.low[who], scores[who, -1])[:, None]) & (product <= wanted.high[who, None])
            fits &= (self.labels[rows] == wanted.labels[who, None]) == wanted.same_label
            fits &= self.ids[rows] != wanted.ids[who, None]
            some = fits.any(axis=1)
            who = who[some]
            # Rows stand by id, so a stable sort puts equal scores in the right order.
            held = np.where(fits[some], product[some].astype(np.float64), -np.inf)
            first = np.argsort(-held, axis=1, kind="stable")[:, :wanted.k]
            all_scores = np.hstack([scores[who], np.take_along_axis(held, first, 1)])
            all_ids = np.hstack([ids[who], self.ids[rows][first]])
            best = np.lexsort((all_ids, -all_scores))[:, :wanted.k]
            scores[who], ids[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
        search, place = np.nonzero(scores > -np.inf)
        return search, ids[search, place], scores[search, place].astype(np.int64)
