"""Closed and top-k itemset mining, for when there are too many frequent itemsets to enumerate."""

from itertools import combinations, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from reelmine.operators.itemsets.baskets import Baskets
from reelmine.operators.itemsets.containment import find_containing_baskets
from reelmine.operators.itemsets.mining import (
    ItemsetMiner,
    frequent_itemsets,
    flatten_single_stratum,
)
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import top_k


def mine_closed_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return (items, size, support, maximal) for frequent itemsets with no equal-support superset.

    An itemset is maximal if it has no frequent superset. The search enumerates closures directly,
    so n items that always co-occur don't require visiting all 2^n subsets.
    """
    itemsets = flatten_single_stratum(
        ItemsetMiner(baskets, [min_support]).mine(closed_only=True)
    )
    candidates = materialize(
        itemsets.withColumn("set_id", monotonically_increasing_id())
    )
    set_items = materialize(
        candidates.selectExpr("set_id", "explode(items) AS item", "support")
    )
    supersets = find_containing_baskets(
        set_items.drop("support"),
        set_items.withColumnRenamed("set_id", "basket_id"),
        F.max("support").alias("support"),
    )
    max_superset_support = (
        supersets.filter("set_id != basket_id")
        .groupBy("set_id")
        .agg(F.max("support").alias("superset_support"))
    )
    return (
        candidates.join(max_superset_support, "set_id", "left")
        .filter("coalesce(superset_support, 0) < support")
        .selectExpr("items", "size", "support", "superset_support IS NULL AS maximal")
    )


def mine_top_k_itemsets(baskets: Baskets, k: int, max_size: int) -> DataFrame:
    """Return (items, size, support, rank) for the `k` most frequent itemsets of each size.

    Ties are broken lexicographically. The threshold starts at half the support of the k-th most
    frequent item and is lowered until `k` itemsets of every size meet it.
    """
    top_items = baskets.cells.groupBy("item").count().orderBy(desc("count")).limit(k)
    threshold = (top_items.agg(F.min("count")).first()[0] or 0) // 2
    while True:
        itemsets = frequent_itemsets(baskets, max(threshold, 2), max_size)
        if itemsets.groupBy("size").count().filter(f"count >= {k}").count() == max_size:
            break
        if threshold <= 2:
            infrequent = _generate_first_k_subsets(baskets, k, max_size).join(
                itemsets, "items", "left_anti"
            )
            itemsets = itemsets.unionByName(infrequent.withColumn("support", lit(1)))
            break
        threshold //= 4
    return top_k(itemsets, ["size"], [desc("support"), "items"], k)


def _generate_first_k_subsets(baskets: Baskets, k: int, max_size: int) -> DataFrame:
    """Generate each basket's first `k` subsets of each size, in lexicographic order.

    These are the only itemsets that can reach the top `k` with a support of 1.
    """
    max_length = k + max_size - 1
    subset_indices = [
        (length, list(positions))
        for length in range(1, max_length + 1)
        for size in range(1, max_size + 1)
        for positions in islice(combinations(range(length), size), k)
    ]
    subset_indices = baskets.cells.sparkSession.createDataFrame(
        subset_indices, "length int, at array<int>"
    )
    return (
        top_k(baskets.cells, ["basket_id"], ["item"], max_length)
        .groupBy("basket_id")
        .agg(
            sort_array(collect_list("item")).alias("head"),
            F.max("rank").alias("length"),
        )
        .join(broadcast(subset_indices), "length")
        .selectExpr("transform(at, i -> head[i]) AS items", "size(at) AS size")
        .distinct()
    )
