"""Cover trees over integer vectors, and exact search for the largest inner products with two of them.

Every node holds the points within its covering radius around one of them. A node's children cover it
with balls of a smaller radius, whose centres lie further apart than that radius. Points that no ball
worth a node of its own gathers stay together in a leaf.

The search walks a tree of queries and a tree of candidates together. No query of a node can score above
the product of the centres plus what the two radii allow, so a pair of nodes is dropped once every
query of the node already has ``k`` better candidates.
"""

from __future__ import annotations

import heapq
import io

import numpy as np

#: A child's radius as a share of its parent's.
SHRINK = 0.75
#: Fewer points than this do not get a node of their own.
LEAF = 8
#: Centres compared with all open points at once.
BATCH = 64

NOTHING = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of integer vectors, as 64-bit integers."""
    high = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1)
    if float(high) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T
    return np.sqrt(np.maximum(square, 0))


def _cover(points: np.ndarray, reach: float) -> np.ndarray:
    """Ball of each point; the first uncovered point opens each ball and takes what is uncovered within ``reach``."""
    ball, balls = np.full(len(points), -1), 0
    while (open_points := np.flatnonzero(ball < 0)).size:
        centres = open_points[:BATCH]
        near = _distances(points[centres], points[open_points]) <= reach
        for centre, row in zip(centres, near, strict=True):
            if ball[centre] < 0:
                own = open_points[row]
                ball[own[ball[own] < 0]] = balls
                ball[centre] = balls
                balls += 1
    return ball


class CoverTree:
    """Points in tree order, and the nodes as arrays; node 0 holds all points.

    The points of node ``i`` are those from ``starts[i]`` to ``stops[i]``, its children ``many[i]`` nodes from
    ``first[i]`` on.
    """

    FIELDS = ("ids", "points", "starts", "stops", "centres", "radii", "first", "many")

    def __init__(self, **fields: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        places, order = points.astype(float), np.arange(len(points))
        nodes = [[0, len(points), 0, True]]  # start, stop, centre, whether it may have children
        radii, first, many = [], [], []
        for start, stop, centre, splits in nodes:  # grows while it is read
            own = order[start:stop]
            away = _distances(places[centre:centre + 1], places[own])[0] if len(own) else np.zeros(1)
            radii.append(away.max())
            first.append(len(nodes))
            many.append(0)
            if not splits or len(own) <= LEAF or not away.max():
                continue
            own = own[np.argsort(own != centre, kind="stable")]  # the node's centre opens the first ball
            ball = _cover(places[own], SHRINK * away.max())
            sizes = np.bincount(ball)
            child = np.where(sizes[ball] >= LEAF, ball, len(sizes))  # the others share a leaf
            turn = np.argsort(child, kind="stable")
            order[start:stop] = own[turn]
            cuts = np.flatnonzero(np.diff(child[turn], prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(own)], strict=True):
                inner = child[turn[low]] < len(sizes)
                nodes.append([start + low, start + high, order[start + low] if inner else centre, inner])
            many[-1] = len(cuts)
        starts, stops, centres, _ = (np.array(c) for c in zip(*nodes, strict=True))
        return cls(ids=ids[order], points=points[order], starts=starts, stops=stops, radii=np.array(radii),
                   centres=places[centres] if len(places) else np.zeros((1, points.shape[1])),
                   first=np.array(first), many=np.array(many))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as fields:
            return cls(**fields)


def highest(centres: np.ndarray, radii: np.ndarray, others: np.ndarray, other_radii: np.ndarray) -> np.ndarray:
    """Upper bound of the inner products between the balls of each pair, with room for rounding."""
    norms, other_norms = np.linalg.norm(centres, axis=1), np.linalg.norm(others, axis=1)
    reach = np.outer(norms + radii, other_norms + other_radii)
    return centres @ others.T + reach - np.outer(norms, other_norms) + 1e-9 * reach + 1


class _Best:
    """The ``k`` best candidates of each query so far: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int, least: float):
        self.k, self.least = k, least
        self.scores, self.ids = np.full((n, k), NOTHING), np.full((n, k), np.iinfo(np.int64).max)
        self.worst = np.full(n, least)

    def add(self, start: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of the queries from ``start`` on with the candidates ``ids``."""
        stop = start + len(scores)
        bar = self.worst[start:stop]
        if scores.shape[1] > self.k:
            kth = np.partition(scores, scores.shape[1] - self.k, axis=1)[:, -self.k]
            bar = np.maximum(bar, kth)
        row, column = np.nonzero((scores >= bar[:, None]) & (scores > NOTHING))
        if not len(row):
            return
        changed = np.unique(row)
        rows = np.concatenate((row, np.repeat(changed, self.k)))
        score = np.concatenate((scores[row, column], self.scores[start + changed].ravel()))
        id_ = np.concatenate((ids[column], self.ids[start + changed].ravel()))
        turn = np.lexsort((id_, ~score, rows))  # ~score: descending without overflow
        rows, score, id_ = rows[turn], score[turn], id_[turn]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = rank < self.k
        self.scores[start + rows[top], rank[top]], self.ids[start + rows[top], rank[top]] = score[top], id_[top]
        kth = self.scores[start:stop, -1]
        self.worst[start:stop] = np.where(kth > NOTHING, np.maximum(kth, self.least), self.least)


def search(queries: CoverTree, candidates: CoverTree, k: int, least: float = -np.inf) -> tuple[np.ndarray, ...]:
    """Query row, candidate id and score of the ``k`` best candidates of each query, its own id left out.

    Candidates below ``least`` may be missing.
    """
    best = _Best(len(queries.ids), k, least)

    def bounds(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        return highest(queries.centres[q], queries.radii[q], candidates.centres[c], candidates.radii[c]).ravel()

    heap = [(-bounds(np.array([0]), np.array([0]))[0], 0, 0)] if len(queries.ids) and len(candidates.ids) else []
    while heap:
        bound, q, c = heapq.heappop(heap)
        start, stop = queries.starts[q], queries.stops[q]
        if -bound < best.worst[start:stop].min():
            continue
        if queries.many[q] and (not candidates.many[c] or queries.radii[q] > candidates.radii[c]):
            pairs = queries.first[q] + np.arange(queries.many[q]), np.array([c])
        elif candidates.many[c]:
            pairs = np.array([q]), candidates.first[c] + np.arange(candidates.many[c])
        else:
            own = slice(candidates.starts[c], candidates.stops[c])
            scores = product(queries.points[start:stop], candidates.points[own])
            scores[queries.ids[start:stop, None] == candidates.ids[own]] = NOTHING
            best.add(start, scores, candidates.ids[own])
            continue
        for bound, a, b in zip(bounds(*pairs), *np.broadcast_arrays(*pairs), strict=True):
            heapq.heappush(heap, (-bound, a, b))
    row, rank = np.nonzero(best.scores > NOTHING)
    return row, best.ids[row, rank], best.scores[row, rank]
