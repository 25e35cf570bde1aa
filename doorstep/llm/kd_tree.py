"""A KD-tree over one shard of vectors, searched in batches of nearby queries to vectorize the arithmetic with NumPy."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 256
QUERY_BATCH_SIZE = 256

# Bounds and scores round differently, so a node is pruned only if its bound misses by more than this relative error.
_ROUNDING_TOLERANCE = 1e-12


class InnerProduct:
    """Metric that scores points by inner product."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every point for every query."""
        return np.einsum("qd,pd->qp", queries, points)

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return, for each query, an upper bound on the score of any point in the bounding box."""
        max_products = np.maximum(queries * low, queries * high)
        return max_products.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(
            max_products
        ).sum(axis=1)


class Euclidean:
    """Metric that scores points by negative squared Euclidean distance."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every point for every query."""
        return -np.stack([np.square(points - query).sum(axis=1) for query in queries])

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return, for each query, an upper bound on the score of any point in the bounding box."""
        return -np.square(queries - np.clip(queries, low, high)).sum(axis=1) * (
            1 - _ROUNDING_TOLERANCE
        )


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


@dataclass(frozen=True)
class Node:
    """The minimum bounding box of ``rows``. An internal node has two ``children``, each with half of the rows."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    children: tuple["Node", ...]

    def leaves(self) -> Iterator["Node"]:
        """Yield the leaf nodes of this subtree."""
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


def build_kd_tree(
    points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
) -> Node:
    """Build a KD-tree by splitting at the median of the widest dimension until no leaf exceeds ``leaf_rows`` rows."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(rows) <= leaf_rows:
        return Node(low, high, rows, ())
    middle = len(rows) // 2
    halves = np.split(
        rows[np.argpartition(node_points[:, (high - low).argmax()], middle)], [middle]
    )
    return Node(
        low,
        high,
        rows,
        tuple(build_kd_tree(points, leaf_rows, np.sort(half)) for half in halves),
    )


def _search_query_batch(
    root: Node,
    points: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    excluded_rows: np.ndarray,
    k: int,
    metric: type,
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), len(points))
    min_scores = min_scores.copy()
    tiebreaker = count()
    frontier = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            metric.bounds(queries, root.low, root.high),
        )
    ]
    while frontier:
        *_, node, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= min_scores[active]]
        if not len(active):
            continue
        for child in node.children:
            bounds = metric.bounds(queries[active], child.low, child.high)
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if not node.children:
            leaf_scores = metric.scores(queries[active], points[node.rows])
            is_candidate = (leaf_scores >= min_scores[active, None]) & (
                node.rows != excluded_rows[active, None]
            )
            has_candidates = is_candidate.any(axis=1)
            active = active[has_candidates]
            leaf_scores = leaf_scores[has_candidates]
            is_candidate = is_candidate[has_candidates]
            all_scores = np.hstack(
                [scores[active], np.where(is_candidate, leaf_scores, -np.inf)]
            )
            all_rows = np.hstack(
                [rows[active], np.where(is_candidate, node.rows, len(points))]
            )
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_k, 1)
            rows[active] = np.take_along_axis(all_rows, top_k, 1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
    return rows, scores


def search(
    points: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    excluded_rows: np.ndarray,
    k: int,
    metric: type,
    leaf_rows: int = LEAF_SIZE,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row and score of each query's top ``k`` points, breaking ties by lowest row.

    A point must score at least the query's ``min_scores`` entry and must not be its ``excluded_rows`` entry. Nodes are
    visited best-first, and a node is pruned for a query once its upper bound is below the query's current k-th score.
    """
    root = build_kd_tree(points, leaf_rows)
    results = []
    for batch in (
        leaf.rows for leaf in build_kd_tree(queries, QUERY_BATCH_SIZE).leaves()
    ):
        rows, scores = _search_query_batch(
            root,
            points,
            queries[batch],
            min_scores[batch],
            excluded_rows[batch],
            k,
            metric,
        )
        is_valid = rows < len(points)
        results.append(
            (batch.repeat(is_valid.sum(axis=1)), rows[is_valid], scores[is_valid])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))
