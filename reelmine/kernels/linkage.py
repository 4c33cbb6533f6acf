"""Centroid-linkage agglomerative clustering within one tile or group."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Squared distances are scaled and rounded so that they are compared to nine decimal places.
ROUNDING_SCALE = 1e9
MAX_SQ_DIST = np.finfo(float).max / ROUNDING_SCALE
# Number of coordinate differences held in memory during the initial nearest-neighbor search.
_BLOCK_VALUES = 1 << 20


class Merge(NamedTuple):
    """A merge of `b` into `a`. `n` and `sums` describe the result, `parents` the old centroids."""

    a: int
    b: int
    sq_dist: float
    n: int
    sums: np.ndarray
    parents: np.ndarray


def merge_closest_pairs(
    ids: np.ndarray, counts: np.ndarray, sums: np.ndarray, max_sq_dist: float = np.inf
) -> Iterator[Merge]:
    """Repeatedly merge the two closest centroids, breaking ties by smallest ids.

    `ids` must be sorted. A heap holds each cluster's last known nearest neighbor, and stale entries
    are recomputed lazily when popped. This keeps memory linear and needs no special handling for
    inversions, where a merge brings a third cluster closer than the pair just merged.
    """
    sums, index = sums.copy(), _SortedCentroidIndex(sums / counts[:, None], max_sq_dist)
    counts, heap = counts.tolist(), []

    def push_nearest(clusters: np.ndarray) -> None:
        for cluster, neighbor, scaled_dist in index.nearest(clusters):
            pair = (cluster, neighbor) if cluster < neighbor else (neighbor, cluster)
            heapq.heappush(
                heap, (scaled_dist, *pair, cluster, counts[cluster], counts[neighbor])
            )

    batch_size = max(_BLOCK_VALUES // sums.size, 1)
    for start in range(0, len(ids), batch_size):
        push_nearest(index.order[start : start + batch_size])

    while heap:
        scaled_dist, a, b, cluster, cluster_size, neighbor_size = heapq.heappop(heap)
        if counts[cluster] != cluster_size:
            continue
        if counts[a + b - cluster] == neighbor_size:
            cluster, counts[a], counts[b] = a, counts[a] + counts[b], 0
            sums[a] += sums[b]
            parents = index.merge(a, b, sums[a] / counts[a])
            yield Merge(
                ids[a],
                ids[b],
                scaled_dist / ROUNDING_SCALE,
                counts[a],
                sums[a].copy(),
                parents,
            )
        push_nearest(np.array([cluster]))


class _SortedCentroidIndex:
    """Centroids sorted along their widest axis, so that a radius search scans a single slice."""

    def __init__(self, centroids: np.ndarray, max_sq_dist: float):
        self._axis = np.ptp(centroids, axis=0).argmax()
        self.order = centroids[:, self._axis].argsort()
        self._places = self.order.argsort()
        self._centroids = np.ascontiguousarray(centroids[self.order].T)
        self._origins = self._centroids[self._axis].copy()
        self._max_sq_dist = max_sq_dist
        self._reach = 1.001 * np.sqrt(max_sq_dist + 1 / ROUNDING_SCALE)
        # Upper bound on how far any centroid has moved from its original sort key.
        self._drift = 0.0

    def nearest(self, clusters: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (cluster, nearest neighbor, scaled squared distance) where a neighbor is in range.

        `clusters` must be sorted as in `order`.
        """
        positions = self._places[clusters]
        queries = self._centroids[:, positions]
        radius = self._reach + 1.001 * self._drift
        start = self._origins.searchsorted(queries[self._axis, 0] - radius)
        stop = self._origins.searchsorted(queries[self._axis, -1] + radius, "right")
        diffs = self._centroids[:, None, start:stop] - queries[:, :, None]
        sq_dists = np.square(diffs, out=diffs).sum(axis=0)
        np.rint(np.multiply(sq_dists, ROUNDING_SCALE, out=sq_dists), out=sq_dists)
        for cluster, position, row in zip(clusters.tolist(), positions, sq_dists):
            row[position - start] = np.inf
            min_dist = float(row[row.argmin()])
            if min_dist < np.inf and min_dist / ROUNDING_SCALE <= self._max_sq_dist:
                tied = self.order[start:stop][row == min_dist]
                yield cluster, int(tied[tied.argmin()]), min_dist

    def merge(self, a: int, b: int, centroid: np.ndarray) -> np.ndarray:
        """Move `a` to `centroid`, mask `b` with infinity, and return their previous centroids."""
        pos_a, pos_b = self._places[a], self._places[b]
        parents = self._centroids[:, (pos_a, pos_b)].T
        self._centroids[:, pos_a], self._centroids[:, pos_b] = centroid, np.inf
        self._drift = max(self._drift, abs(centroid[self._axis] - self._origins[pos_a]))
        return parents


def find_roots(members: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Resolve each member to its root within the given parent links, using pointer jumping."""
    order = np.argsort(members)
    while (has_grandparent := np.isin(parents, members)).any():
        parent_idx = order[
            np.searchsorted(members, parents[has_grandparent], sorter=order)
        ]
        grandparents = parents[parent_idx]
        parents = parents.copy()
        parents[has_grandparent] = grandparents
    return parents
