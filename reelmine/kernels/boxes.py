"""A k-d tree for spatial partitioning. Its leaf IDs are used as Spark partition keys."""

from collections.abc import Callable, Iterator

import numpy as np

NO_ID = np.iinfo(np.int64).max


def _median_split_point(values: np.ndarray) -> float:
    """Return the midpoint of the gap next to the median, so boxes don't touch distant neighbors."""
    upper = values[values > np.median(values)].min(initial=values.max())
    lower = values[values < upper].max()
    midpoint = lower / 2 + upper / 2
    return midpoint if lower <= midpoint < upper else lower


class BoxTree:
    """A k-d tree that splits on the widest axis until each leaf has at most `leaf_size` points.

    The root is node 0. A node's children are `child` and `child + 1`; leaves have `child` 0.
    `low` and `high` hold each node's bounding box. The boxes initially cover the entire space, and
    `shrink_boxes` tightens them to the data. Duplicate points are split by ID if IDs are given.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, ids: np.ndarray | None = None
    ):
        dims = points.shape[1]
        coordinates = self._with_ids(points, ids)
        unbounded = np.full(dims + 1, np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        splits = []
        for rows, low, high in nodes:
            spread = (
                np.ptp(coordinates[rows], axis=0) if len(rows) > leaf_size else None
            )
            if spread is None or not spread.any():
                splits.append((0, 0, 0.0))
                continue
            axis = spread[:dims].argmax() if spread[:dims].any() else dims
            values = coordinates[rows, axis]
            threshold = _median_split_point(values)
            axis_mask = np.arange(dims + 1) == axis
            splits.append((len(nodes), axis, threshold))
            nodes.append(
                (rows[values <= threshold], low, np.where(axis_mask, threshold, high))
            )
            nodes.append(
                (rows[values > threshold], np.where(axis_mask, threshold, low), high)
            )
        self.child, self._axis, self._cut = (
            np.array(column) for column in zip(*splits)
        )
        self.low = np.array([low[:dims] for _, low, _ in nodes])
        self.high = np.array([high[:dims] for _, _, high in nodes])
        self.first_id = np.full(len(nodes), NO_ID)

    @staticmethod
    def _with_ids(points: np.ndarray, ids: np.ndarray | None) -> np.ndarray:
        return np.column_stack([points, np.zeros(len(points)) if ids is None else ids])

    def place(self, points: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf ID for each point."""
        coordinates = self._with_ids(points, ids)
        return self.descend(
            len(points),
            lambda nodes, rows: coordinates[rows, self._axis[nodes]] > self._cut[nodes],
        )

    def descend(self, n_rows: int, should_go_right: Callable) -> np.ndarray:
        """Route each row to one leaf, branching on `should_go_right(nodes, rows)` at each node."""
        nodes = np.zeros(n_rows, np.int64)
        while len(rows := np.flatnonzero(self.child[nodes])):
            nodes[rows] = self.child[nodes[rows]] + should_go_right(nodes[rows], rows)
        return nodes

    def reach(
        self, n_rows: int, should_visit: Callable
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows that pass `should_visit(node, rows)` along its whole path.

        Visits higher coordinates first, and lower IDs among duplicate points, to tighten the
        pruning bounds as early as possible.
        """
        stack = [(0, np.arange(n_rows))]
        while stack:
            node, rows = stack.pop()
            rows = rows[should_visit(node, rows)]
            if len(rows) and (child := self.child[node]):
                is_id_split = self._axis[node] == self.low.shape[1]
                stack += [(child + is_id_split, rows), (child + 1 - is_id_split, rows)]
            elif len(rows):
                yield node, rows

    def reached_pairs(
        self, n_rows: int, should_visit: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output of `reach` as parallel arrays of row indices and leaf IDs."""
        visited = [(0, np.arange(0)), *self.reach(n_rows, should_visit)]
        leaves = [np.full(len(rows), leaf) for leaf, rows in visited]
        return np.concatenate([rows for _, rows in visited]), np.concatenate(leaves)

    def shrink_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update each node's bounding box and `first_id` from the given leaf contents."""
        self.low[:], self.high[:] = low.max(axis=0), high.min(axis=0)
        np.minimum.at(self.low, leaves, low)
        np.maximum.at(self.high, leaves, high)
        np.minimum.at(self.first_id, leaves, ids)
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            self.low[node] = self.low[children].min(axis=0)
            self.high[node] = self.high[children].max(axis=0)
            self.first_id[node] = self.first_id[children].min()
