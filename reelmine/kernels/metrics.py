"""Cost functions minimized by vector search, with cheap lower bounds for pruning."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

# Conservative bound on the relative error of a matrix product.
_PRODUCT_ERROR = 1e-13


class Metric(Protocol):
    """A search cost, rounded so that floating-point noise cannot break ties.

    Costs at or below `ignored_up_to` are excluded from the results.
    """

    ignored_up_to: float

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Return the coordinates used to partition the vectors into bounding boxes."""

    def bounds(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, a lower bound on the cost of any vector in its box."""

    def estimates(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cost estimates from one matrix product, and each query's error margin."""

    def costs(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the exact cost of each vector for the query in the same row."""


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute squared norms axis by axis, so the result is independent of the batch shape."""
    return sum(np.square(vectors).T)


@dataclass(frozen=True)
class SquaredDistance(Metric):
    """The squared Euclidean distance."""

    decimals: int = 9
    ignored_up_to: float = -np.inf

    def coordinates(self, vectors):
        return vectors

    def bounds(self, queries, low, high):
        return self.costs(queries, np.minimum(np.maximum(queries, low), high))

    def estimates(self, queries, vectors):
        queries = queries - vectors[0]
        vectors = vectors - vectors[0]
        query_sq = _squared_norms(queries)
        vector_sq = _squared_norms(vectors)
        left = np.column_stack([queries, query_sq, np.ones_like(query_sq)])
        right = np.column_stack([-2 * vectors, np.ones_like(vector_sq), vector_sq])
        return left @ right.T, 10.0**-self.decimals + _PRODUCT_ERROR * (
            query_sq + vector_sq.max()
        )

    def costs(self, queries, vectors):
        with np.errstate(over="ignore"):
            return _squared_norms(queries - vectors).round(self.decimals)


@dataclass(frozen=True)
class NegativeDot(Metric):
    """The negated dot product, so that the lowest cost is the highest score.

    A score is at most the product of the two norms, and factor models have few high-norm vectors.
    The norm is therefore added as an extra coordinate, scaled so that boxes are split on it first.
    """

    decimals: int = 12
    ignored_up_to: float = -np.inf
    stretch: float = 32.0

    def coordinates(self, vectors):
        return np.column_stack(
            [vectors, self.stretch * np.sqrt(_squared_norms(vectors))]
        )

    def bounds(self, queries, low, high):
        box_bound = np.maximum(queries * low[..., :-1], queries * high[..., :-1]).sum(
            axis=1
        )
        norm_bound = np.sqrt(_squared_norms(queries)) * high[..., -1] / self.stretch
        return -np.minimum(box_bound, norm_bound).round(self.decimals)

    def estimates(self, queries, vectors):
        max_scores = np.sqrt(_squared_norms(queries) * _squared_norms(vectors).max())
        return queries @ -vectors.T, 10.0**-self.decimals + _PRODUCT_ERROR * max_scores

    def costs(self, queries, vectors):
        return -(queries * vectors).sum(axis=1).round(self.decimals)
