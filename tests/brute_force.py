"""Brute-force reference implementations used to verify the production algorithms."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def supports(
    baskets: Iterable[set[int]], min_support: int = 1
) -> dict[tuple[int, ...], int]:
    """Return support counts of frequent itemsets by enumerating every subset of every basket."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }


def merges(
    ids: list[int], sums: np.ndarray, counts: list[int] | None = None
) -> list[tuple]:
    """Return the centroid-linkage merges as (step, a, b, sq_dist, n).

    Recomputes the full distance matrix at every step. `ids` must be sorted.
    """
    ids, sums = list(ids), np.array(sums, float)
    counts = np.array(counts or [1] * len(ids))
    steps = []
    while len(ids) > 1:
        centroids = sums / counts[:, None]
        sq_dists = sum((coords[:, None] - coords) ** 2 for coords in centroids.T).round(
            9
        )
        sq_dists[np.tril_indices(len(ids))] = np.inf
        a, b = divmod(sq_dists.argmin(), len(ids))
        sums[a] += sums[b]
        counts[a] += counts[b]
        steps.append(
            (len(steps) + 1, ids[a], ids.pop(b), float(sq_dists[a, b]), int(counts[a]))
        )
        sums = np.delete(sums, b, axis=0)
        counts = np.delete(counts, b)
    return steps


def assign_clusters(ids: Iterable[int], steps: list[tuple]) -> dict[int, int]:
    """Map each ID to its cluster after applying the given merge steps."""
    assignments = {point_id: point_id for point_id in ids}
    for _, a, b, *_ in steps:
        assignments = {
            point_id: a if cluster == b else cluster
            for point_id, cluster in assignments.items()
        }
    return assignments
