"""Generates candidate frequent item pairs without self-joining the largest baskets.

When items are users and baskets are movies, a popular movie's basket contains most users, making
its pairs too costly to enumerate. However, two items with `s` baskets in common must also co-occur
outside their `s - 1` largest baskets, so those are excluded per item before the self-join. This is
the prefix filter used in set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006), and it never
drops a frequent pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, struct

from reelmine.plans.lineage import materialize
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.ranking import MAX_PUSHED_LIMIT, top_k
from reelmine.plans.skew import materialize_if_needed, skew_join

# Baskets up to this size are cheap to self-join, and each one makes the filter more selective.
CROWDED_BASKET = 16


def generate_candidate_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return a superset of the (item, partner) pairs found in at least `min_support` baskets.

    `basket_items` is a materialized table of (basket_id, item, item_support). `item` is the less
    frequent of the pair, so a very common item mostly appears as `partner` and has low fan-out.
    """
    basket_sizes = materialize_if_needed(
        basket_items.groupBy("basket_id")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    sort_key = struct("size", "basket_id")
    with_sizes = skew_join(basket_items, basket_sizes, "basket_id").withColumn(
        "crowding", sort_key
    )
    largest_baskets = top_k(
        with_sizes.filter(f"size > {CROWDED_BASKET}"),
        ["item"],
        [desc("crowding")],
        min(min_support - 1, MAX_PUSHED_LIMIT),
    )
    item_cutoffs = largest_baskets.groupBy("item").agg(
        count("*").alias("withheld"), F.min("crowding").alias("cutoff")
    )
    filtered_items = materialize(
        skew_join(with_sizes, item_cutoffs, "item", "left")
        .filter("cutoff IS NULL OR crowding < cutoff")
        .selectExpr(
            "basket_id", "item_support", "item", "coalesce(withheld, 0) AS withheld"
        )
    )
    # Any shared basket missing from the self-join was excluded by the item with the lower cutoff.
    return (
        pairs_by_key(filtered_items, "basket_id", ["item_support", "item"])
        .selectExpr(
            "a.item", "b.item AS partner", "greatest(a.withheld, b.withheld) AS unseen"
        )
        .groupBy("item", "partner", "unseen")
        .count()
        .filter(f"count + unseen >= {min_support}")
        .select("item", "partner")
    )
