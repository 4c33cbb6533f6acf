"""Depth-first search for the frequent extensions of one itemset."""

from collections.abc import Iterator

import numpy as np

Extension = tuple[list[int], np.ndarray]


def frequent_extensions(
    entries: tuple[np.ndarray, np.ndarray],
    strata: np.ndarray,
    weights: np.ndarray,
    min_supports: list[int],
    max_extension_size: int | None,
    closed_only: bool,
) -> Iterator[Extension]:
    """Yield each non-empty frequent itemset in the given baskets with its support per stratum.

    `entries` holds parallel arrays of basket indices and items; `strata` and `weights` are per
    basket. With `closed_only`, items present in every supporting basket (the itemset's closure)
    are added directly instead of being branched on.
    """
    all_rows, items = entries
    unique_items, all_codes = np.unique(items, return_inverse=True)
    n_strata = len(min_supports)

    def extend_itemset(itemset, support, rows, codes, start) -> Iterator[Extension]:
        bin_indices = codes * n_strata + strata[rows]
        counts = np.bincount(
            bin_indices, weights[rows], len(unique_items) * n_strata
        ).reshape(-1, n_strata)
        is_candidate = (counts >= min_supports).any(axis=1)
        if closed_only:
            in_closure = is_candidate & (counts == support).all(axis=1)
            if in_closure[:start].any():
                return
            itemset = itemset + unique_items[in_closure].tolist()
            is_candidate &= ~in_closure
        if itemset:
            yield itemset, support.astype(np.int64)
        if len(itemset) == max_extension_size:
            return
        mask = is_candidate[codes]
        rows, codes = rows[mask], codes[mask]
        for code in np.flatnonzero(is_candidate[start:]) + start:
            contains_item = np.zeros(len(weights), bool)
            contains_item[rows[codes == code]] = True
            mask = contains_item[rows] & (
                codes != code if closed_only else codes > code
            )
            extended = [*itemset, int(unique_items[code])]
            yield from extend_itemset(
                extended, counts[code], rows[mask], codes[mask], code + 1
            )

    return extend_itemset(
        [], np.bincount(strata, weights, n_strata), all_rows, all_codes, 0
    )
