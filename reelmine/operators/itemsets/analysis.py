"""Utilities for sizing, comparing and approximating itemset mining runs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelmine.functions.text import format_itemset
from reelmine.operators.itemsets.baskets import Baskets, RelativeSupport
from reelmine.operators.itemsets.mining import ItemsetMiner, frequent_itemsets
from reelmine.plans.lineage import materialize
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.ranking import add_group_row_number

# Probability that a given itemset's sampled relative support falls outside the error bound.
_SAMPLING_FAILURE_PROBABILITY = 1e-12
_HASH_RANGE = 1 << 40


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format itemsets as text and rank them by item ids within each size.

    Returns (itemset, size, support, position).
    """
    return add_group_row_number(itemsets, "size", ["items"], "position").select(
        format_itemset("items").alias("itemset"), "size", "support", "position"
    )


def generate_next_candidates(level: DataFrame) -> DataFrame:
    """Return (items, n_subsets) for each size k + 1 union of two k-itemsets in `level`.

    Candidates are not pruned; `n_subsets` counts a candidate's subsets in `level`. The join key is
    an itemset with one item removed, so every joined pair contributes to the result.
    """
    subsets = level.selectExpr("items", "explode(items) AS item").selectExpr(
        "array_remove(items, item) AS stem", "item"
    )
    # A candidate with n subsets is generated n(n - 1) / 2 times.
    return (
        pairs_by_key(materialize(subsets), "stem", ["item"])
        .groupBy(expr("sort_array(concat(stem, array(a.item, b.item))) AS items"))
        .count()
        .selectExpr("items", "int(ceil(sqrt(2 * count))) AS n_subsets")
    )


def generate_son_candidates(
    interactions: DataFrame, relative_support: RelativeSupport, n_chunks: int
) -> DataFrame:
    """Generate and verify two-pass SON candidates (Savasere, Omiecinski and Navathe, 1995).

    Users are partitioned into chunks by id. An itemset is a candidate if it meets any chunk's
    scaled minimum support. Returns (items, size, n_chunks, support, frequent). Chunks are mined as
    strata, so no chunk has to fit in one task, and global supports come from the same pass.
    """
    baskets = Baskets.of(
        interactions, stratum=f"pmod(user_id, {n_chunks})", n_strata=n_chunks
    )
    min_support = relative_support.of(baskets.total)
    chunk_min_supports = [
        -(-min_support * n // baskets.total) if n else 1 for n in baskets.counts
    ]
    chunk_count_expr = " + ".join(
        f"int(supports[{i}] >= {threshold})"
        for i, threshold in enumerate(chunk_min_supports)
    )
    support_expr = " + ".join(f"supports[{i}]" for i in range(n_chunks))
    candidates = ItemsetMiner(baskets, chunk_min_supports).mine()
    return candidates.selectExpr(
        "items",
        "size(items) AS size",
        f"{chunk_count_expr} AS n_chunks",
        f"{support_expr} AS support",
        f"{support_expr} >= {min_support} AS frequent",
    )


def _build_segment_miner(
    baskets: Baskets, relative_support: RelativeSupport
) -> ItemsetMiner:
    return ItemsetMiner(baskets, [relative_support.of(n) for n in baskets.counts])


def frequent_items_by_segment(
    baskets: Baskets, segment_names: Sequence[str], relative_support: RelativeSupport
) -> DataFrame:
    """Return (segment, item, support, n_baskets) for the frequent items in each named stratum."""
    miner = _build_segment_miner(baskets, relative_support)
    stratum = col("stratum")
    return (
        miner.first_level()
        .selectExpr("item", "posexplode(supports) AS (stratum, support)")
        .filter(col("support") >= lit(miner.min_supports)[stratum])
        .select(
            lit(list(segment_names))[stratum].alias("segment"),
            "item",
            "support",
            lit(baskets.counts)[stratum].cast("bigint").alias("n_baskets"),
        )
    )


def contrast_segments(
    baskets: Baskets, segment_names: tuple[str, str], relative_support: RelativeSupport
) -> DataFrame:
    """Find itemsets frequent in either of two strata, with exact supports and shares in both.

    Returns (items, supports, shares, frequent_in), where `frequent_in` is a segment name or 'both'.
    """
    miner = _build_segment_miner(baskets, relative_support)
    in_first, in_second = (
        expr(f"supports[{i}] >= {s}") for i, s in enumerate(miner.min_supports)
    )
    shares = [
        expr(f"try_divide(supports[{i}], {n})") for i, n in enumerate(baskets.counts)
    ]
    frequent_in = (
        when(in_first & in_second, "both")
        .when(in_first, segment_names[0])
        .otherwise(segment_names[1])
    )
    return miner.mine().withColumns(
        {"shares": array(*shares), "frequent_in": frequent_in}
    )


def sweep_supports(baskets: Baskets, min_supports: dict[int, int]) -> DataFrame:
    """Count frequent itemsets at several support thresholds, mining only once at the lowest.

    Returns (setting, size, min_support, n_sets).
    """
    map_entries = ", ".join(
        f"{setting}, {support}L" for setting, support in min_supports.items()
    )
    return (
        frequent_itemsets(baskets, min(min_supports.values()))
        .selectExpr(
            "size", "support", f"explode(map({map_entries})) AS (setting, min_support)"
        )
        .filter("support >= min_support")
        .groupBy("setting", "size", "min_support")
        .agg(count("*").alias("n_sets"))
    )


def estimate_frequent_itemsets(
    interactions: DataFrame, relative_support: RelativeSupport, error: float
) -> DataFrame:
    """Estimate frequent movie itemsets from a sample of users, returning (items, size, share).

    Users are sampled by hash before the first shuffle. Hoeffding's bound sets the sample size,
    independent of the input size, so that each share is within `error` of its true value
    (Toivonen, 1996). Inputs with fewer users than that are mined in full, giving exact results.
    """
    min_sample_size = math.log(2 / _SAMPLING_FAILURE_PROBABILITY) / (2 * error**2)
    n_users = interactions.agg(approx_count_distinct("user_id")).first()[0]
    # Oversample by 25% to allow for error in the approximate user count.
    sample_fraction = min(1.0, 1.25 * min_sample_size / max(n_users, 1))
    user_hash = pmod(xxhash64("user_id"), lit(_HASH_RANGE))
    baskets = Baskets.of(
        interactions.filter(user_hash < math.ceil(sample_fraction * _HASH_RANGE))
    )
    itemsets = frequent_itemsets(baskets, relative_support)
    return itemsets.selectExpr("items", "size", f"support / {baskets.total} AS share")
