"""Partition a vector space into cells with roughly equal point counts, for use as shuffle keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class KDTreeCells:
    """A k-d tree whose leaves are the cells. Node ``i`` has children ``first[i]`` and ``first[i] + 1``."""

    axis: np.ndarray
    border: np.ndarray
    first: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, leaf_size: int) -> KDTreeCells:
        """Split at the median of the highest-variance axis until no cell exceeds ``leaf_size`` distinct points."""
        node_points = [np.unique(sample, axis=0)]
        nodes = []
        while len(nodes) < len(node_points):
            points, node_points[len(nodes)] = node_points[len(nodes)], None
            if len(points) <= leaf_size:
                nodes.append((0, 0.0, -1))
                continue
            axis = np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1).argmax()
            values = points[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, threshold, len(node_points)))
            node_points += [points[values <= threshold], points[values > threshold]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(active := np.flatnonzero(self.first[nodes] >= 0)):
            parents = nodes[active]
            nodes[active] = self.first[parents] + (
                points[active, self.axis[parents]] > self.border[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all cells within each point's search radius. Return (point indices, cells), sorted by point."""
        point_ids = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        sq_dists = np.zeros_like(points)
        matches = []
        while len(point_ids):
            is_internal = self.first[nodes] >= 0
            matches.append(np.stack([point_ids[~is_internal], nodes[~is_internal]]))
            point_ids = point_ids[is_internal]
            nodes = nodes[is_internal]
            sq_dists = sq_dists[is_internal]
            offsets = points[point_ids, self.axis[nodes]] - self.border[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(point_ids)), self.axis[nodes]] = (
                offsets * offsets
            )
            overlaps_far = far_sq_dists.sum(axis=1) <= squared_radii[point_ids] * (
                1 + 1e-12
            )
            near = self.first[nodes] + (offsets > 0)
            far = self.first[nodes] + (offsets <= 0)
            point_ids = np.append(point_ids, point_ids[overlaps_far])
            nodes = np.append(near, far[overlaps_far])
            sq_dists = np.vstack([sq_dists, far_sq_dists[overlaps_far]])
        pairs = np.hstack(matches)
        return tuple(pairs[:, np.argsort(pairs[0], kind="stable")])
