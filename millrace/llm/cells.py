"""Partition a low-dimensional space into cluster-aligned cells and find neighbouring cells."""

from typing import NamedTuple

import numpy as np

TREE_DEPTH = 12
NUM_CELLS = 1 << TREE_DEPTH

_MIN_SPLIT_POINTS = 16
_REFINEMENT_ITERATIONS = 4


class Bisection(NamedTuple):
    """A binary space partitioning tree. Node n has children 2n and 2n + 1; cells with close ids share most planes."""

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> "Bisection":
        """Build the tree by recursively splitting the sample with 2-means, which tends to split between clusters."""
        tree = cls(np.zeros((NUM_CELLS, sample.shape[1])), np.zeros(NUM_CELLS))
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node < NUM_CELLS and len(points) >= _MIN_SPLIT_POINTS:
                tree.normals[node], tree.cuts[node] = _find_split_plane(points)
                is_right = points @ tree.normals[node] > tree.cuts[node]
                stack += [
                    (2 * node, points[~is_right]),
                    (2 * node + 1, points[is_right]),
                ]
        return tree

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(TREE_DEPTH):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", points, self.normals[nodes]) > self.cuts[nodes]
            )
        return nodes - NUM_CELLS


class BoundingBoxes(NamedTuple):
    """The non-empty ``cells`` in ascending order, with the minimum and maximum coordinates of the points in each."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def within(self, cells: np.ndarray, distance: float) -> np.ndarray:
        """Return the cells whose box is within ``distance`` of the box of any given cell, which must be non-empty."""
        is_near = np.zeros(len(self.cells), bool)
        for i in np.searchsorted(self.cells, cells):
            candidates = np.flatnonzero(~is_near)
            gaps = np.maximum(
                self.lows[candidates] - self.highs[i],
                self.lows[i] - self.highs[candidates],
            ).clip(0)
            is_near[candidates] = np.linalg.norm(gaps, axis=1) <= distance
        return self.cells[is_near]


def _find_split_plane(points: np.ndarray) -> tuple[np.ndarray, float]:
    normal = np.eye(points.shape[1])[points.var(axis=0).argmax()]
    threshold = points.mean(axis=0) @ normal
    for _ in range(_REFINEMENT_ITERATIONS):
        is_right = points @ normal > threshold
        if is_right.all() or not is_right.any():
            break
        left_mean = points[~is_right].mean(axis=0)
        right_mean = points[is_right].mean(axis=0)
        normal = right_mean - left_mean
        threshold = (right_mean - left_mean) @ (right_mean + left_mean) / 2
    return normal, threshold
