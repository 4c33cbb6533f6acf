"""Vectorized centroid linkage up to a distance limit, with thousands of merges per array operation.

At a small radius, clusters form small connected components, and all components perform their next
merge in one batch. If a new centroid falls within that radius of any current or former cluster of
another component, the two components are combined and their merges recomputed. At convergence no
component can have affected another, so the merges match `merge_closest_pairs` exactly. The radius
then increases and the components are rebuilt.
"""

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from reelmine.kernels.linkage import ROUNDING_SCALE, merge_closest_pairs

# At or below this many clusters, merge sequentially.
SMALL_CLUSTER_COUNT = 256
# Components are padded to these sizes. Larger ones are split recursively from a smaller radius.
_PADDED_WIDTHS = (2, 4, 8, 16, 32, 64)
# Growth factor for the squared radius. The result is clamped so that the estimated fraction of
# clusters with a neighbor in range stays within _LINKED_FRACTIONS.
_RADIUS_GROWTH = 1.3
_LINKED_FRACTIONS = (0.2, 0.6)
_NUM_PROBES = 32
_GRID_AXES = 4
_CELLS_PER_AXIS = 2**14
# If two adjacent cells hold more points than this, they all join one component without distance
# checks, which keeps memory usage linear.
_DENSITY_THRESHOLD = 48


class Merges(NamedTuple):
    """A batch of `Merge` records, stored as parallel arrays."""

    a: np.ndarray
    b: np.ndarray
    sq_dist: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    parents: np.ndarray

    @property
    def centroids(self) -> np.ndarray:
        """The centroids of the merged clusters."""
        return self.sums / self.n[:, None]

    def take(self, rows: np.ndarray) -> "Merges":
        """Select merges by row indices or a boolean mask."""
        return Merges(*(column[rows] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each merge's rank when sorted by (distance, a, b)."""
        return np.lexsort((self.b, self.a, self.sq_dist)).argsort()


def merges_within(
    ids: np.ndarray, counts: np.ndarray, sums: np.ndarray, max_sq_dist: float
) -> Merges:
    """Return the merges of `merge_closest_pairs` up to a finite distance, in the same order."""
    batches, sq_reach = [], 0.0
    while len(ids) > SMALL_CLUSTER_COUNT:
        sq_reach = min(max_sq_dist, _next_sq_radius(sums / counts[:, None], sq_reach))
        merges = _merge_by_component(counts, sums, sq_reach)
        if merges is None:
            break
        batches.append(merges._replace(a=ids[merges.a], b=ids[merges.b]))
        if sq_reach == max_sq_dist:
            return _concat_merges(batches)
        counts, sums = counts.copy(), sums.copy()
        np.maximum.at(counts, merges.a, merges.n)
        is_last_merge = merges.n == counts[merges.a]
        sums[merges.a[is_last_merge]] = merges.sums[is_last_merge]
        ids, counts, sums = (
            np.delete(array, merges.b, axis=0) for array in (ids, counts, sums)
        )
    return _concat_merges(
        [*batches, _merge_sequentially(ids, counts, sums, max_sq_dist)]
    )


def _concat_merges(batches: Iterable[Merges]) -> Merges:
    return Merges(*map(np.concatenate, zip(*batches)))


def _empty_merges(dims: int) -> Merges:
    empty_ints = np.empty(0, np.int64)
    return Merges(
        empty_ints,
        empty_ints,
        np.empty(0),
        empty_ints,
        np.empty((0, dims)),
        np.empty((0, 2, dims)),
    )


def _merge_sequentially(
    ids: np.ndarray, counts: np.ndarray, sums: np.ndarray, sq_reach: float
) -> Merges:
    merges = list(merge_closest_pairs(ids, counts, sums, sq_reach))
    return (
        Merges(*map(np.array, zip(*merges))) if merges else _empty_merges(sums.shape[1])
    )


def _next_sq_radius(centroids: np.ndarray, sq_reach: float) -> float:
    """Choose a squared radius that covers at least one pair and tends to keep components small."""
    coordinates = np.ascontiguousarray(centroids.T)
    nearest_sq_dists = [
        np.partition(
            sum(np.square(values - coord) for values, coord in zip(coordinates, probe)),
            1,
        )[1]
        for probe in centroids[:: 1 + len(centroids) // _NUM_PROBES]
    ]
    bounds = (
        np.rint(
            np.quantile(nearest_sq_dists, _LINKED_FRACTIONS, method="higher")
            * ROUNDING_SCALE
        )
        / ROUNDING_SCALE
    )
    return np.clip(sq_reach * _RADIUS_GROWTH, *bounds)


def _merge_by_component(
    counts: np.ndarray, sums: np.ndarray, sq_reach: float
) -> Merges | None:
    """Return the ordered merges of rows within `sq_reach`, or None if a component has most rows."""
    centroids = sums / counts[:, None]
    pending = np.arange(len(counts))
    grid = _Grid(centroids, pending, sq_reach)
    components = _union_components(pending, grid.links(centroids, pending))
    merges = _empty_merges(sums.shape[1])
    while len(pending):
        if np.bincount(components).max() > len(components) / 2:
            return None
        new_merges = _merge_within_components(
            pending, components[pending], counts, sums, sq_reach
        )
        merges = _concat_merges([merges, new_merges])
        if not len(new_merges.a):
            break
        grids = grid, _Grid(merges.centroids, merges.a, sq_reach)
        edges = np.hstack([g.links(new_merges.centroids, new_merges.a) for g in grids])
        new_components = _union_components(components, edges)
        needs_recompute = np.isin(
            new_components, new_components[new_components != components], kind="table"
        )
        components = new_components
        pending = np.flatnonzero(needs_recompute)
        merges = merges.take(~needs_recompute[merges.a])
    # Restore the global merge order by sorting on the running maximum rank within each component.
    component_order = components[merges.a].argsort(kind="stable")
    offsets = components[merges.a[component_order]] * len(component_order)
    sort_keys = (
        np.maximum.accumulate(merges.ranks()[component_order] + offsets) - offsets
    )
    return merges.take(component_order[sort_keys.argsort(kind="stable")])


def _union_components(components: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the endpoints of all edges and label each row with its component's lowest row index."""
    components = components.copy()
    while (
        edges := components[edges[:, components[edges[0]] != components[edges[1]]]]
    ).size:
        np.minimum.at(components, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots := components[components], components):
            components = roots
    return components


def _merge_within_components(
    rows: np.ndarray,
    components: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
    sq_reach: float,
) -> Merges:
    """Compute each component's merges independently. They are ordered only within a component."""
    rows = rows[components.argsort(kind="stable")]
    sizes = np.unique(components, return_counts=True)[1]
    starts = sizes.cumsum() - sizes
    batches = [_empty_merges(sums.shape[1])]
    for width in _PADDED_WIDTHS:
        in_bucket = (sizes > width // 2) & (sizes <= width)
        offsets = np.arange(width)
        members = rows.take(starts[in_bucket, None] + offsets, mode="clip")
        padded_counts = np.where(offsets < sizes[in_bucket, None], counts[members], 0)
        batches += _merge_vectorized(members, padded_counts, sums[members], sq_reach)
    for oversized_idx in np.flatnonzero(sizes > _PADDED_WIDTHS[-1]):
        members = rows[
            starts[oversized_idx] : starts[oversized_idx] + sizes[oversized_idx]
        ]
        batches.append(merges_within(members, counts[members], sums[members], sq_reach))
    return _concat_merges(batches)


def _merge_vectorized(
    members: np.ndarray, counts: np.ndarray, sums: np.ndarray, sq_reach: float
) -> Iterator[Merges]:
    """Yield one batch per step with each component's next merge. Padding slots have count 0."""
    if not len(members):
        return
    left_idx, right_idx = np.triu_indices(members.shape[1], 1)
    while len(members):
        centroids = sums / np.where(counts, counts, np.nan)[..., None]
        pair_sq_dists = sum(
            np.square(x[:, left_idx] - x[:, right_idx])
            for x in centroids.transpose(2, 0, 1)
        )
        quantized = np.fmin(np.rint(pair_sq_dists * ROUNDING_SCALE), np.inf)
        closest = quantized.argmin(axis=1)
        sq_dists = quantized[np.arange(len(quantized)), closest] / ROUNDING_SCALE
        active = np.flatnonzero(sq_dists <= sq_reach)
        members, counts, sums, centroids = (
            x[active] for x in (members, counts, sums, centroids)
        )
        a, b = (
            (np.arange(len(active)), idx[closest[active]])
            for idx in (left_idx, right_idx)
        )
        counts[a], counts[b], sums[a] = counts[a] + counts[b], 0, sums[a] + sums[b]
        parents = np.stack([centroids[a], centroids[b]], axis=1)
        yield Merges(
            members[a], members[b], sq_dists[active], counts[a], sums[a], parents
        )


class _Grid:
    """A grid index with cells at least twice the radius wide, so queries scan two per axis."""

    def __init__(self, points: np.ndarray, owner_ids: np.ndarray, sq_reach: float):
        self._sq_reach = 1.001 * (sq_reach + 1 / ROUNDING_SCALE)
        coordinates = np.ascontiguousarray(points.T)
        spans = np.ptp(coordinates, axis=1)
        self._axes = spans.argsort()[-_GRID_AXES:]
        self._low = coordinates.min(axis=1)[self._axes]
        self._widths = np.maximum(
            2 * np.sqrt(self._sq_reach), spans[self._axes] / _CELLS_PER_AXIS
        )
        self._strides = (2 * _CELLS_PER_AXIS) ** np.arange(len(self._axes))
        self._cells, self._coordinates, self._owners = self._by_cell(
            points, owner_ids, shift=1.0
        )

    def _by_cell(
        self, points: np.ndarray, owner_ids: np.ndarray, shift: float
    ) -> tuple:
        grid_coords = np.fmin(
            (points[:, self._axes] - self._low) / self._widths, _CELLS_PER_AXIS
        )
        cells = (grid_coords.clip(min=0) + shift).astype(np.int64) @ self._strides
        order = cells.argsort()
        return (
            cells[order],
            np.ascontiguousarray(points.take(order, axis=0).T),
            owner_ids[order],
        )

    def links(self, points: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of edges between owner IDs.

        Each query point is connected, possibly indirectly, to every indexed point within the
        radius. It may also be connected to points outside the radius.
        """
        corner_cells, coordinates, owner_ids = self._by_cell(
            points, owner_ids, shift=0.5
        )
        edges = []
        dense_range_deltas = np.zeros(len(self._cells), np.int64)
        for offsets in product(*((0, stride) for stride in self._strides[1:])):
            starts, stops = (
                self._cells.searchsorted(corner_cells + sum(offsets, i)) for i in (0, 2)
            )
            dense_idx = np.flatnonzero(stops - starts > _DENSITY_THRESHOLD)
            np.add.at(dense_range_deltas, starts[dense_idx], 1)
            np.add.at(dense_range_deltas, stops[dense_idx] - 1, -1)
            edges.append([owner_ids[dense_idx], self._owners[starts[dense_idx]]])
            sizes = stops - starts
            sizes[dense_idx] = 0
            query_idx = np.arange(len(sizes)).repeat(sizes)
            candidate_idx = (
                np.arange(len(query_idx)) + (stops - sizes.cumsum())[query_idx]
            )
            diffs = (
                x[query_idx] - y[candidate_idx]
                for x, y in zip(coordinates, self._coordinates)
            )
            in_range = np.flatnonzero(sum(map(np.square, diffs)) <= self._sq_reach)
            edges.append(
                [owner_ids[query_idx[in_range]], self._owners[candidate_idx[in_range]]]
            )
        chain_idx = np.flatnonzero(dense_range_deltas.cumsum())
        return np.hstack([*edges, self._owners[[chain_idx, chain_idx + 1]]])
