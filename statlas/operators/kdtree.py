"""NumPy k-d tree for assigning points to cells and running nearest-neighbour search within a task."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

POINTS_PER_LEAF = 64


def depth_for_leaves(num_leaves: float) -> int:
    """Return the minimum depth of a tree with at least `num_leaves` leaves."""
    return math.ceil(math.log2(max(num_leaves, 1)))


class KdTree:
    """A median-split k-d tree stored as arrays. The root is node 1, and node n has children 2n and 2n + 1."""

    def __init__(self, axis: np.ndarray, cut: np.ndarray):
        self.axis = axis
        self.cut = cut
        self.depth = depth_for_leaves(len(cut))

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> KdTree:
        axis = np.zeros(2**depth, int)
        cut = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points) > 1:
                axis[node] = np.where(
                    np.ptp(node_points, axis=0) > 0, node_points.var(axis=0), -1
                ).argmax()
                values = node_points[:, axis[node]]
                # Keep the split threshold below the maximum value so that neither child is empty.
                cut[node] = min(np.median(values), np.nextafter(values.max(), -np.inf))
            is_right = node_points[:, axis[node]] > cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axis, cut)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point."""
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with every leaf within its radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), int)
        # Per-axis offset of each point from the bounding box of its current node.
        box_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            offset = points[index, self.axis[node]] - self.cut[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(index)), self.axis[node]] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radius[index]
            near_child = 2 * node + (offset > 0)
            far_child = 2 * node + (offset <= 0)
            index = np.concatenate([index, index[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            box_offsets = np.concatenate([box_offsets, far_offsets[crosses_split]])
        return index, node


def _group_by_leaf(index: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    return {
        leaf: index[positions]
        for leaf, positions in pd.Series(index).groupby(leaves).indices.items()
    }


def closest(
    queries: np.ndarray, points: np.ndarray, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's `k` nearest points within its radius.

    Distances are padded with infinity if fewer than `k` points are in range. Ties go to the lower index.
    """
    tree = KdTree.grow(points, depth_for_leaves(len(points) / POINTS_PER_LEAF))
    indices_by_leaf = _group_by_leaf(np.arange(len(points)), tree.locate(points))
    distances = np.full((len(queries), k), np.inf)
    neighbour_idx = np.zeros((len(queries), k), int)

    def search_leaves(index: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, query_idx in _group_by_leaf(index, leaves).items():
            point_idx = indices_by_leaf.get(leaf, np.zeros(0, int))
            candidate_distances = np.hstack(
                [
                    distances[query_idx],
                    np.linalg.norm(
                        queries[query_idx, None] - points[point_idx], axis=2
                    ),
                ]
            )
            candidate_idx = np.hstack(
                [
                    neighbour_idx[query_idx],
                    np.broadcast_to(point_idx, (len(query_idx), len(point_idx))),
                ]
            )
            nearest = np.lexsort((candidate_idx, candidate_distances))[:, :k]
            distances[query_idx] = np.take_along_axis(
                candidate_distances, nearest, axis=1
            )
            neighbour_idx[query_idx] = np.take_along_axis(
                candidate_idx, nearest, axis=1
            )

    query_leaves = tree.locate(queries)
    search_leaves(np.arange(len(queries)), query_leaves)
    index, leaves = tree.reach(queries, np.minimum(radius, distances[:, -1]))
    is_other_leaf = leaves != query_leaves[index]
    search_leaves(index[is_other_leaf], leaves[is_other_leaf])
    return np.where(distances <= radius[:, None], distances, np.inf), neighbour_idx
