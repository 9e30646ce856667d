"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class VantagePointTree:
    """A complete binary tree whose nodes are numbered from 1 in level order.

    Node ``n`` routes points within ``radii[n]`` of ``vantages[n]`` to node ``2n``, and all others to ``2n + 1``.
    """

    depth: int
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, depth: int) -> VantagePointTree:
        """Build a tree from ``points``, choosing each node's radius to split its points as evenly as possible."""
        vantages = np.zeros(1 << depth, np.uint64)
        radii = np.zeros(1 << depth, np.int16)
        nodes = np.ones(len(points), np.int64)
        for level in range(depth):
            width = 1 << level
            vantages[nodes] = points
            distances = np.bitwise_count(points ^ vantages[nodes])
            counts = np.bincount(
                (nodes - width) * _NUM_DISTANCES + distances,
                minlength=width * _NUM_DISTANCES,
            )
            cumulative_counts = counts.reshape(width, _NUM_DISTANCES).cumsum(axis=1)
            radii[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > radii[nodes])
        return cls(depth, vantages, radii)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        point_indices, leaves = self.leaves_near(points, 0)
        return leaves[np.argsort(point_indices)]

    def leaves_near(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, leaves) for all leaves that may hold a match within ``max_distance``, sorted by leaf.

        By the triangle inequality, a neighbor's distance to a vantage point differs from the query point's by at most
        ``max_distance``. Branches outside that range are pruned.
        """
        point_indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margins = (
                np.bitwise_count(points[point_indices] ^ self.vantages[nodes])
                - self.radii[nodes]
            )
            inner = np.flatnonzero(margins <= max_distance)
            outer = np.flatnonzero(margins > -max_distance)
            point_indices = np.concatenate([point_indices[inner], point_indices[outer]])
            nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
        leaves = (nodes - (1 << self.depth)).astype(np.min_scalar_type(1 << self.depth))
        order = np.argsort(leaves, kind="stable")
        return point_indices[order], leaves[order].astype(np.int64)
