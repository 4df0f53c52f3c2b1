"""Cover trees over a single block of integer vectors, and dual-tree maximum inner product search.

The bound for a pair of nodes is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import heapq
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import lengths_to_offsets

# Children cover their points within this fraction of the parent's radius, unless that requires too many children.
SHRINK, MAX_CHILDREN = 0.5, 32

# Scores are clamped to the range [-MAX_SCORE, MAX_SCORE].
MAX_SCORE = 2**63 - 1

_SENTINEL_SCORE = -MAX_SCORE - 1
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 512


class CoverTree(NamedTuple):
    """An array-backed cover tree in which each node holds the points in the slice ``start:end``. Node 0 is the root.

    A node's centre is one of its points and its radius is computed from the data, so bounds hold for any tree shape.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child_offsets: np.ndarray

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.child_offsets[node], self.child_offsets[node + 1])


def build_cover_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    order = np.argsort(ids, kind="stable")
    coordinates = points.astype(np.float64)
    nodes = [(order[0], 0, len(ids))]
    radii = []
    child_counts = []
    for centre, start, end in nodes:
        members = order[start:end].copy()
        centred_points = coordinates[members] - coordinates[centre]
        radii.append(np.linalg.norm(centred_points, axis=1).max())
        centres, assignments = _split_node(centred_points, leaf_size)
        child_counts.append(len(centres))
        if centres:
            order[start:end] = members[np.argsort(assignments, kind="stable")]
            boundaries = start + lengths_to_offsets(np.bincount(assignments))
            nodes.extend(
                zip(members[centres], boundaries[:-1], boundaries[1:], strict=True)
            )
    centre, start, end = np.array(nodes).T
    child_offsets = 1 + lengths_to_offsets(child_counts)
    return CoverTree(
        ids[order],
        points[order],
        coordinates[centre],
        np.array(radii),
        start,
        end,
        child_offsets,
    )


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by farthest-point sampling. Return the origin if the input is empty."""
    centres = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(centres) < count and min_sq_distances.any():
        centres.append(points[min_sq_distances.argmax()].astype(np.float64))
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centres[-1]).sum(axis=1)
        )
    return np.array(centres or [np.zeros(points.shape[1])])


def compute_score_upper_bounds(
    points: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """For each point and ball, return an upper bound on the point's inner product with any vector in the ball."""
    padded_radii = radii + _ROUNDING_TOLERANCE * (
        radii + np.linalg.norm(centres, axis=1)
    )
    return np.maximum(
        points @ centres.T + np.outer(np.linalg.norm(points, axis=1), padded_radii),
        _SENTINEL_SCORE,
    )


def compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products of the rows, using the fastest numeric type that keeps partial sums exact."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    scores = left.astype(np.float64) @ right.astype(np.float64).T
    if left_norms.max() * right_norms.max() < 2**52:
        return scores.astype(np.int64)
    if left_norms.max() * right_norms.max() < 2**62:
        return left.astype(np.int64) @ right.astype(np.int64).T
    is_exact = np.outer(left_norms, right_norms) < 2**52
    scores = np.where(is_exact, scores, 0).astype(np.int64)
    for row, column in np.argwhere(~is_exact):
        score = sum(
            int(a) * int(b)
            for a, b in zip(left[row].tolist(), right[column].tolist(), strict=True)
        )
        scores[row, column] = max(-MAX_SCORE, min(score, MAX_SCORE))
    return scores


def _split_node(
    centred_points: np.ndarray, leaf_size: int
) -> tuple[list[int], np.ndarray]:
    """Split a node's centred points, returning the child centre indices (empty for a leaf) and each point's child.

    The node's own centre is chosen first (nesting), then repeatedly the farthest point (separation), until every point
    is near a centre (covering). The node remains a leaf if the split would only separate a few outliers.
    """
    sq_norms = np.einsum("ij,ij->i", centred_points, centred_points)
    min_sq_distances = sq_norms.copy()
    assignments = np.zeros(len(centred_points), np.int64)
    centres = [sq_norms.argmin()]
    if len(centred_points) <= leaf_size:
        return [], assignments
    max_children = min(MAX_CHILDREN, 2 * len(centred_points) // leaf_size)
    sq_cover_radius = SHRINK**2 * sq_norms.max()
    while (
        len(centres) < max_children
        and min_sq_distances[farthest := min_sq_distances.argmax()] > sq_cover_radius
    ):
        sq_distances = (
            sq_norms
            + sq_norms[farthest]
            - 2 * (centred_points @ centred_points[farthest])
        )
        assignments[sq_distances < min_sq_distances] = len(centres)
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        centres.append(farthest)
    is_degenerate = (
        len(centres) == MAX_CHILDREN
        and min_sq_distances.max() > sq_cover_radius
        and np.mean(assignments == 0) > 0.9
    )
    return ([] if is_degenerate or len(centres) == 1 else centres), assignments


class DualTreeSearch:
    """Find each query's top ``k`` data points by inner product, excluding its own id. Ties go to the smaller id.

    ``floors`` are the pruning thresholds: each query's k-th best score so far, in tree order. They may be carried over
    from an earlier search.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray | None = None,
    ) -> None:
        self.compared = 0
        self.floors = (
            np.full(len(queries.ids), _SENTINEL_SCORE) if floors is None else floors
        )
        self._queries = queries
        self._data = data
        self._k = k
        self._pending = [(-np.inf, 0, 0)]
        self._scores = np.full((len(queries.ids), k), _SENTINEL_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a best-first search over node pairs and return the query ids, data ids and scores."""
        queries, data = self._queries, self._data
        while self._pending:
            negated_bound, query_node, data_node = heapq.heappop(self._pending)
            query_slice = slice(queries.start[query_node], queries.end[query_node])
            if max(-negated_bound, _SENTINEL_SCORE) < self.floors[query_slice].min():
                continue
            query_children = queries.children(query_node)
            data_children = data.children(data_node)
            if len(query_children) and (
                not len(data_children)
                or queries.radius[query_node] >= data.radius[data_node]
            ):
                self._queue(query_children, np.full_like(query_children, data_node))
            elif len(data_children):
                self._queue(np.full_like(data_children, query_node), data_children)
            else:
                for start in range(
                    data.start[data_node], data.end[data_node], _ROWS_PER_BATCH
                ):
                    self._compare(
                        query_slice,
                        slice(start, min(start + _ROWS_PER_BATCH, data.end[data_node])),
                    )
        rows, ranks = np.nonzero(self._scores > _SENTINEL_SCORE)
        return queries.ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]

    def _queue(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Push node pairs onto the priority queue, ordered by the score upper bound from their centres and radii."""
        left = self._queries.centre[query_nodes]
        left_radius = self._queries.radius[query_nodes]
        right = self._data.centre[data_nodes]
        right_radius = self._data.radius[data_nodes]
        left_norm = np.linalg.norm(left, axis=1)
        right_norm = np.linalg.norm(right, axis=1)
        slack = (
            left_radius * right_norm
            + right_radius * left_norm
            + left_radius * right_radius
        )
        bounds = (
            np.einsum("ij,ij->i", left, right)
            + slack
            + _ROUNDING_TOLERANCE * (slack + left_norm * right_norm)
        )
        for entry in zip(
            (-bounds).tolist(), query_nodes.tolist(), data_nodes.tolist(), strict=True
        ):
            heapq.heappush(self._pending, entry)

    def _compare(self, query_slice: slice, data_slice: slice) -> None:
        scores = compute_exact_inner_products(
            self._queries.points[query_slice], self._data.points[data_slice]
        )
        data_ids = self._data.ids[data_slice]
        self.compared += scores.size
        best_scores = self._scores[query_slice]
        best_ids = self._ids[query_slice]
        floors = self.floors[query_slice]
        rows, columns = np.nonzero(
            (scores >= floors[:, None])
            & (self._queries.ids[query_slice, None] != data_ids)
        )

        affected_rows = np.unique(rows)
        candidate_rows = np.concatenate([np.repeat(affected_rows, self._k), rows])
        candidate_scores = np.concatenate(
            [best_scores[affected_rows].ravel(), scores[rows, columns]]
        )
        candidate_ids = np.concatenate(
            [best_ids[affected_rows].ravel(), data_ids[columns]]
        )
        order = np.lexsort((candidate_ids, ~candidate_scores, candidate_rows))
        top_k = order[
            np.searchsorted(candidate_rows[order], affected_rows)[:, None]
            + np.arange(self._k)
        ]
        best_scores[affected_rows], best_ids[affected_rows] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )
        np.maximum(floors, best_scores[:, -1], out=floors)
