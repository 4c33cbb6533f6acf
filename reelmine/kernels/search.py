"""Exact top-k search for the lowest-cost vectors in one tile, breaking ties by smaller id."""

from functools import partial
from itertools import chain

import numpy as np

from reelmine.kernels.boxes import BoxTree
from reelmine.kernels.metrics import Metric

_LEAF_SIZE = 512
_QUERIES_PER_BATCH = 512


def find_greedy_leaves(
    tree: BoxTree, queries: np.ndarray, metric: Metric
) -> np.ndarray:
    """Return the leaf each query reaches by always taking the child with the smaller bound."""

    def goes_right(nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        left, right = (
            metric.bounds(queries[rows], tree.low[child], tree.high[child])
            for child in (tree.child[nodes], tree.child[nodes] + 1)
        )
        return right < left

    return tree.descend(len(queries), goes_right)


class TopKCandidates:
    """The running top `k` (cost, id) pairs per query, each initialized to the query's limit."""

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        limits: tuple[np.ndarray, np.ndarray],
    ):
        self._queries = queries
        self._k = k
        self._metric = metric
        self._limits = limits
        self.costs, self.ids = (
            np.repeat(limit[:, None], k, axis=1) for limit in limits
        )

    def found(self) -> np.ndarray:
        """Return a mask of the slots that hold a result rather than the initial limit."""
        limit_costs, limit_ids = self._limits
        return (self.costs != limit_costs[:, None]) | (self.ids != limit_ids[:, None])

    def may_improve(self, tree: BoxTree, node: int, rows: np.ndarray) -> np.ndarray:
        """Return whether the node may hold a vector better than each given query's k-th best."""
        bounds = self._metric.bounds(
            self._queries[rows], tree.low[node], tree.high[node]
        )
        kth_costs = self.costs[rows, -1]
        kth_ids = self.ids[rows, -1]
        return (bounds < kth_costs) | (bounds == kth_costs) & (
            tree.first_id[node] < kth_ids
        )

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
    ) -> None:
        """Update the top k from vectors sorted by id, skipping `excluded` (query row, id) pairs."""
        coordinates = self._metric.coordinates(vectors)
        tree = BoxTree(coordinates, _LEAF_SIZE, ids)
        leaves = tree.place(coordinates, ids)
        tree.shrink_boxes(leaves, coordinates, coordinates, ids)
        members = _positions_by_value(leaves)
        in_tile = np.flatnonzero(np.isin(excluded[1], ids))
        in_tile = in_tile[np.argsort(excluded[0][in_tile], kind="stable")]
        skip_rows = excluded[0][in_tile]
        skip_idx = np.searchsorted(ids, excluded[1][in_tile])
        skips_by_leaf = _positions_by_value(leaves[skip_idx])

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            idx = members[leaf]
            skips = skips_by_leaf.get(leaf, np.arange(0))
            # Both arrays are sorted by query row, so each batch reads only its own slice.
            lo, hi = skips.searchsorted(skip_rows.searchsorted([rows[0], rows[-1] + 1]))
            skips = skips[lo:hi]
            skips = skips[np.isin(skip_rows[skips], rows, kind="table")]
            if (tree.low[leaf] == tree.high[leaf]).all():
                # Among duplicate vectors, only the smallest non-excluded ids can make the top k.
                idx = idx[: self._k + np.bincount(skip_rows[skips], minlength=1).max()]
                skips = skips[skip_idx[skips] <= idx[-1]]
            masked = rows.searchsorted(skip_rows[skips]), idx.searchsorted(
                skip_idx[skips]
            )
            self._compare(rows, ids[idx], vectors[idx], masked)

        greedy_leaves = find_greedy_leaves(tree, self._queries, self._metric)
        reachable = tree.reach(len(greedy_leaves), partial(self.may_improve, tree))
        remaining = (
            (leaf, rows[greedy_leaves[rows] != leaf]) for leaf, rows in reachable
        )
        for leaf, rows in chain(_positions_by_value(greedy_leaves).items(), remaining):
            for start in range(0, len(rows), _QUERIES_PER_BATCH):
                scan_leaf(leaf, rows[start : start + _QUERIES_PER_BATCH])

    def _compare(
        self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, masked
    ) -> None:
        """Prune vectors by estimated cost, then merge the rest into the top k by exact cost."""
        metric = self._metric
        queries = self._queries[rows]
        limits = self.costs[rows, -1]
        estimates, margins = metric.estimates(queries, vectors)
        if len(ids) >= self._k and np.isinf(limits).any():
            definitely_valid = estimates > metric.ignored_up_to + margins[:, None]
            definitely_valid[masked] = False
            valid_estimates = np.where(definitely_valid, estimates, np.inf)
            valid_estimates.partition(self._k - 1)
            limits = np.minimum(limits, valid_estimates[:, self._k - 1] + margins)
        # An estimate that overflowed to NaN compares false, so it prunes nothing.
        pruned = estimates > (limits + margins)[:, None]
        pruned[masked] = True
        query_idx, vector_idx = np.divmod(np.flatnonzero(~pruned), len(ids))
        costs = metric.costs(queries[query_idx], vectors[vector_idx])
        if (is_valid := costs > metric.ignored_up_to).any():
            self._offer(
                rows[query_idx[is_valid]], costs[is_valid], ids[vector_idx[is_valid]]
            )

    def _offer(self, rows: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> None:
        affected = np.unique(rows)
        rows = np.append(rows, affected.repeat(self._k))
        costs = np.append(costs, self.costs[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort((ids, costs, rows))
        top_k = order[rows[order].searchsorted(affected)[:, None] + np.arange(self._k)]
        self.costs[affected], self.ids[affected] = costs[top_k], ids[top_k]


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
