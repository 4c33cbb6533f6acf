"""Incremental maintenance of frequent movie itemsets as users' baskets grow.

The store also tracks near-frequent itemsets, and an upper bound (`ceiling`) on the support of all
others (pre-large itemsets: Hong, Wang and Tao, 2001). Each batch raises the bound by the number of
baskets it changes. While the bound stays below the minimum support, only those baskets are
counted. Otherwise, all stored interactions are mined again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from reelmine.operators.itemsets.baskets import Baskets, RelativeSupport
from reelmine.operators.itemsets.containment import find_containing_baskets
from reelmine.operators.itemsets.mining import frequent_itemsets
from reelmine.operators.ratings import extract_interactions
from reelmine.plans.lineage import materialize, materialize_with_metrics
from reelmine.plans.skew import skew_join
from reelmine.sinks.versions import Table

# Track itemsets that reach at least this percentage of the minimum support.
_TRACKING_THRESHOLD = RelativeSupport(90)


class ItemsetStore:
    """Stores, under `path`, the movie itemsets found in at least `percent` of user baskets."""

    def __init__(self, spark: SparkSession, path: str, percent: RelativeSupport):
        self.percent = percent
        self._cells = Table(
            spark, f"{path}/baskets", "stratum int, basket_id bigint, item bigint"
        )
        self._tracked = Table(
            spark,
            f"{path}/itemsets",
            "items array<bigint>, support bigint, frequent boolean",
        )

    def frequent(self) -> DataFrame:
        """Return (items, support) for the currently frequent itemsets."""
        return self._tracked.read().filter("frequent").drop("frequent")

    def build(self, rating_log: DataFrame) -> None:
        """Initialize the store from a rating log."""
        version = self._cells.replace(_get_distinct_basket_items(rating_log))
        self._mine(version.number)

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Apply a batch of ratings, and compare the itemsets that are frequent before or after it.

        Returns (items, support_before, support_after, status), with exact supports on both sides
        and a status of 'kept', 'added' or 'dropped'.
        """
        metadata = self._tracked.require_latest().notes
        before = self._tracked.read()
        basket_items = _get_distinct_basket_items(batch)
        version = self._cells.add(
            skew_join(
                basket_items, self._cells.read(), basket_items.columns, "left_anti"
            )
        )

        # Includes items from any refresh that was interrupted before committing its counts.
        new_items = self._cells.read(after=metadata["baskets_version"])
        affected_baskets = self._touched_cells(new_items)
        n_affected, n_new = (
            affected_baskets.groupBy("basket_id")
            .agg(F.min("fresh").alias("is_new"))
            .agg(count("*"), count_if("is_new"))
            .first()
        )
        n_baskets = metadata["n_baskets"] + n_new
        ceiling = metadata["ceiling"] + n_affected
        if ceiling >= self.percent.of(n_baskets):
            self._mine(version.number)
        elif n_affected:
            updated_itemsets = _with_support_gain(before, affected_baskets).selectExpr(
                "items", "support + gain AS support"
            )
            self._commit(updated_itemsets, n_baskets, ceiling, version.number)
        return _compare(before, self._tracked.read(), affected_baskets)

    def _touched_cells(self, new_items: DataFrame) -> DataFrame:
        """Return all items of the baskets in `new_items`, flagging the new ones as `fresh`."""
        affected_ids = new_items.select("basket_id").distinct()
        return materialize(
            skew_join(self._cells.read(), affected_ids, "basket_id", "left_semi")
            .join(new_items.withColumn("fresh", lit(True)), new_items.columns, "left")
            .fillna(False, "fresh")
        )

    def _mine(self, baskets_version: int) -> None:
        baskets = Baskets(self._cells.read())
        min_tracked_support = _TRACKING_THRESHOLD.of(baskets.min_support(self.percent))
        self._commit(
            frequent_itemsets(baskets, min_tracked_support),
            baskets.total,
            min_tracked_support - 1,
            baskets_version,
        )

    def _commit(
        self, itemsets: DataFrame, n_baskets: int, ceiling: int, baskets_version: int
    ) -> None:
        min_support = self.percent.of(n_baskets)
        self._tracked.replace(
            itemsets.selectExpr(
                "items", "support", f"support >= {min_support} AS frequent"
            ),
            n_baskets=n_baskets,
            ceiling=ceiling,
            baskets_version=baskets_version,
        )


def _get_distinct_basket_items(rating_log: DataFrame) -> DataFrame:
    basket_items = extract_interactions(rating_log).selectExpr(
        "0 AS stratum", "user_id AS basket_id", "movie_id AS item"
    )
    return basket_items.distinct()


def _with_support_gain(itemsets: DataFrame, affected_baskets: DataFrame) -> DataFrame:
    """Add `gain`, the number of baskets in which a new item completes the itemset."""
    members = materialize(
        itemsets.selectExpr("items AS set_id", "explode(items) AS item")
    )
    support_gains = (
        find_containing_baskets(
            members, affected_baskets, F.max("fresh").alias("fresh")
        )
        .filter("fresh")
        .groupBy(col("set_id").alias("items"))
        .agg(count("*").alias("gain"))
    )
    return itemsets.join(support_gains, "items", "left").fillna(0, "gain")


def _compare(
    before: DataFrame, after: DataFrame, affected_baskets: DataFrame
) -> DataFrame:
    is_missing_support = "support_before IS NULL OR support_after IS NULL"
    diff_df, metrics = materialize_with_metrics(
        before.toDF("items", "support_before", "was")
        .join(after.toDF("items", "support_after", "now"), "items", "full")
        .filter("was OR now")
        .selectExpr(
            "items",
            "support_before",
            "support_after",
            "CASE WHEN was AND now THEN 'kept' WHEN now THEN 'added' ELSE 'dropped' END AS status",
        ),
        n_one_sided=count_if(expr(is_missing_support)),
    )
    if not metrics["n_one_sided"]:
        return diff_df
    backfilled_df = _with_support_gain(
        diff_df.filter(is_missing_support), affected_baskets
    ).selectExpr(
        "items",
        "coalesce(support_before, support_after - gain) AS support_before",
        "coalesce(support_after, support_before + gain) AS support_after",
        "status",
    )
    return diff_df.filter(f"NOT ({is_missing_support})").unionByName(backfilled_df)
