"""Set containment join: finds the baskets that contain every item of a given itemset."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from reelmine.operators.itemsets.baskets import Baskets
from reelmine.plans.lineage import materialize
from reelmine.plans.skew import materialize_if_needed, skew_join


def find_containing_baskets(
    set_items: DataFrame, basket_items: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return (set_id, size, basket_id) for each itemset and each basket that contains it.

    `set_items` (set_id, item) and `basket_items` (basket_id, item, ...) must be materialized and
    deduplicated. An itemset is checked only against baskets containing its least frequent item.
    Both sides keep one row per item, so neither itemsets nor baskets have a size limit.
    `aggregates` are evaluated over the `basket_items` rows in each match.
    """
    item_counts = basket_items.groupBy("item").count()
    rarest_items = materialize(
        skew_join(set_items, item_counts, "item", "left")
        .groupBy("set_id")
        .agg(
            count("*").cast("int").alias("size"),
            count("count").alias("n_held"),
            min_by("item", "count").alias("item"),
        )
        .filter("n_held = size")
        .drop("n_held")
    )
    candidates = skew_join(
        basket_items.select("basket_id", "item"), rarest_items, "item"
    ).drop("item")
    return (
        skew_join(candidates, set_items, "set_id", matches="size")
        .join(basket_items, ["basket_id", "item"])
        .groupBy("set_id", "size", "basket_id")
        .agg(count("*").alias("n_held"), *aggregates)
        .filter("n_held = size")
        .drop("n_held")
    )


@dataclass(frozen=True)
class Bundles:
    """Caller-supplied movie itemsets, deduplicated so that each is matched only once.

    `members` holds (set_id, item), and `names` (set_id, bundle_id) maps each bundle to its itemset.
    """

    members: DataFrame
    names: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Bundles":
        """Build bundles from (bundle_id, movie_id) rows, dropping nulls and duplicates."""
        bundle_items = (
            df.selectExpr("bundle_id", "movie_id AS item").dropna().distinct()
        )
        # A bundle may not fit in one row, so compare itemsets by size and a 128-bit digest.
        digest_expr = (
            "struct(count(*), bit_xor(xxhash64(item)), bit_xor(xxhash64(string(item))))"
        )
        digests = materialize_if_needed(
            bundle_items.groupBy("bundle_id").agg(
                expr(
                    f"{digest_expr}::struct<size: bigint, low: bigint, high: bigint> AS digest"
                )
            )
        )
        canonical_ids = digests.groupBy("digest").agg(
            F.min("bundle_id").alias("set_id")
        )
        id_mapping = materialize(
            skew_join(digests, canonical_ids, "digest").select("set_id", "bundle_id")
        )
        set_items = skew_join(
            bundle_items, id_mapping.filter("set_id = bundle_id"), "bundle_id"
        )
        return cls(materialize(set_items.select("set_id", "item")), id_mapping)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace `set_id` with `bundle_id`, repeating each row per bundle with that itemset."""
        value_columns = df.drop("set_id").columns
        return skew_join(df, self.names, "set_id").select("bundle_id", *value_columns)

    def matches(self, baskets: Baskets) -> DataFrame:
        """Return (bundle_id, basket_id) for each bundle and each basket that contains it."""
        return self.named(
            find_containing_baskets(self.members, baskets.cells).drop("size")
        )

    def supports(self, baskets: Baskets, min_support: int) -> DataFrame:
        """Return (bundle_id, size, support) for bundles in at least `min_support` baskets."""
        return self.named(
            find_containing_baskets(self.members, baskets.cells)
            .groupBy("set_id", "size")
            .agg(count("*").alias("support"))
            .filter(col("support") >= min_support)
        )
