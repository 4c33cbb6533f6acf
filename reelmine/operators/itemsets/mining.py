"""Mines exact frequent itemsets of any size using iterative prefix projection.

A projection has rows (stratum, prefix, tail, weight): `weight` baskets contain the frequent itemset
`prefix`, and `tail` lists their candidate extension items. Duplicate rows are merged, so a
projection scales with the number of distinct baskets rather than the total basket count.

While any prefix is too large for one task, the next level is counted with a regular aggregation
and the projection advances to that level. Once every prefix fits, each is mined to any depth
within one task, all in a single stage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, collect_list, explode, sort_array

from reelmine.functions.vectors import elementwise
from reelmine.kernels.arrow import to_entries
from reelmine.kernels.extensions import frequent_extensions
from reelmine.operators.itemsets.baskets import Baskets, RelativeSupport
from reelmine.operators.itemsets.overlap import generate_candidate_pairs
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.plans.ranking import MAX_PUSHED_LIMIT
from reelmine.plans.skew import repartition_across_cores, skew_join
from reelmine.plans.tasks import union_all

# Maximum number of tail items a prefix can have and still be mined in one task.
TASK_ENTRIES = 2_000_000
# Baskets are collected into single rows only if the frequent item count is within this limit.
# The higher limit applies when the support is too high for `generate_candidate_pairs` to help.
FEW_ITEMS = 128
HIGH_SUPPORT_ITEM_LIMIT = 8192
_OUTPUT_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Projection:
    """The materialized rows of a projected database and the total length of their tails."""

    rows: DataFrame
    n_entries: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Projection":
        """Merge duplicate rows and materialize the result."""
        materialized, metrics = materialize_with_metrics(
            _merge_duplicate_rows(rows), entries=F.sum(F.size("tail"))
        )
        return cls(materialized, metrics["entries"] or 0)

    def fits_tasks(self) -> bool:
        """Return whether every prefix is small enough to be mined in one task."""
        if self.n_entries <= TASK_ENTRIES:
            return True
        entry_counts = self.rows.groupBy("prefix").agg(
            F.sum(F.size("tail")).alias("entries")
        )
        return entry_counts.filter(f"entries > {TASK_ENTRIES}").isEmpty()

    def descend(self, level: DataFrame) -> "Projection":
        """Project onto `level`, the frequent extensions of the current prefixes."""
        extensions = level.groupBy("prefix").agg(collect_list("item").alias("viable"))
        pruned = skew_join(self.rows, extensions, "prefix").withColumn(
            "tail", array_intersect("tail", "viable")
        )
        return Projection.of(_extend_prefixes(pruned))


def _merge_duplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stratum", "prefix", "tail").agg(
        F.sum("weight").alias("weight")
    )


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    """Extend the prefix by each tail item except the last; later items form the new tail."""
    return (
        _merge_duplicate_rows(rows.filter("size(tail) > 1"))
        .selectExpr("*", "posexplode(slice(tail, 1, size(tail) - 1)) AS (at, item)")
        .selectExpr(
            "stratum",
            "array_append(prefix, item) AS prefix",
            "slice(tail, at + 2, size(tail)) AS tail",
            "weight",
        )
    )


def level_to_itemsets(level: DataFrame) -> DataFrame:
    """Convert a level's (prefix, item, supports) rows to (items, supports)."""
    return level.selectExpr(
        "sort_array(array_append(prefix, item)) AS items", "supports"
    )


@dataclass(frozen=True)
class ItemsetMiner:
    """Mines the itemsets that meet the minimum support in at least one stratum."""

    baskets: Baskets
    min_supports: list[int]

    def __post_init__(self):
        if (
            len(self.min_supports) != self.baskets.n_strata
            or min(self.min_supports) < 1
        ):
            raise ValueError(
                f"need a support of at least 1 per stratum, not {self.min_supports}"
            )

    def mine(self, max_size: int | None = None, closed_only: bool = False) -> DataFrame:
        """Return materialized (items, supports) rows, with exact supports in every stratum.

        `closed_only` allows non-closed itemsets to be pruned, though some may remain.
        """
        if max_size is not None and (max_size < 1 or closed_only):
            raise ValueError(
                "max_size must be at least 1, and can't be combined with closed_only"
            )
        level, n_items = materialize_with_count(self.first_level())
        results = [level_to_itemsets(level)]
        size = 1
        projection = None
        while n_items > 1 and size != max_size:
            projection = (
                projection.descend(level)
                if projection
                else self.project(level, n_items)
            )
            if projection.fits_tasks():
                max_extension_size = None if max_size is None else max_size - size
                results.append(
                    self._finish(projection, max_extension_size, closed_only)
                )
                break
            level = materialize(self.next_level(projection))
            results.append(level_to_itemsets(level))
            size += 1
        return materialize(union_all(results))

    def first_level(self) -> DataFrame:
        """Return the frequent 1-itemsets as (prefix, item, supports), with an empty prefix."""
        frequent_items = self._count(self.baskets.cells, ["item"], weight="1")
        return frequent_items.selectExpr(
            "CAST(array() AS array<bigint>) AS prefix", "item", "supports"
        )

    def next_level(self, projection: Projection) -> DataFrame:
        """Return the frequent one-item extensions of each prefix as (prefix, item, supports)."""
        entries = projection.rows.withColumn("item", explode("tail"))
        return self._count(entries, ["prefix", "item"], weight="weight")

    def project(self, first_level: DataFrame, n_items: int) -> Projection:
        """Project the baskets onto the `n_items` frequent 1-itemsets."""
        item_supports = first_level.selectExpr(
            "item", "array_max(supports) AS item_support"
        )
        basket_items = skew_join(self.baskets.cells, item_supports, "item")
        min_support = min(self.min_supports)
        item_limit = (
            FEW_ITEMS if min_support <= MAX_PUSHED_LIMIT else HIGH_SUPPORT_ITEM_LIMIT
        )
        if n_items <= item_limit:
            return Projection.of(_extend_prefixes(_build_root_projection(basket_items)))
        return Projection.of(
            _build_item_projections(materialize(basket_items), min_support)
        )

    def _count(self, entries: DataFrame, keys: list[str], weight: str) -> DataFrame:
        supports = elementwise(
            f"sum(if(stratum = {{i}}, {weight}, 0))", self.baskets.n_strata
        )
        is_frequent = " OR ".join(
            f"supports[{i}] >= {s}" for i, s in enumerate(self.min_supports)
        )
        return (
            entries.groupBy(*keys).agg(supports.alias("supports")).filter(is_frequent)
        )

    def _finish(
        self, projection: Projection, max_extension_size: int | None, closed_only: bool
    ) -> DataFrame:
        min_supports = self.min_supports
        int_list_type = pa.list_(pa.int64())
        schema = pa.schema({"items": int_list_type, "supports": int_list_type})

        def mine_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            prefix = rows["prefix"][0].as_py()
            extensions = frequent_extensions(
                to_entries(rows["tail"]),
                rows["stratum"].to_numpy(),
                rows["weight"].to_numpy(),
                min_supports,
                max_extension_size,
                closed_only,
            )
            while batch := list(islice(extensions, _OUTPUT_BATCH_SIZE)):
                itemsets = [sorted(prefix + extension) for extension, _ in batch]
                yield pa.record_batch(
                    [itemsets, [supports for _, supports in batch]], schema=schema
                )

        return (
            repartition_across_cores(projection.rows, "prefix")
            .groupBy("prefix")
            .applyInArrow(mine_prefix, "items array<bigint>, supports array<bigint>")
        )


def _build_root_projection(basket_items: DataFrame) -> DataFrame:
    """Build one row per basket, with an empty prefix and all its frequent items as the tail."""
    return (
        basket_items.groupBy("stratum", "basket_id")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .selectExpr(
            "stratum", "CAST(array() AS array<bigint>) AS prefix", "tail", "1 AS weight"
        )
    )


def _build_item_projections(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Build one row per item and basket, limiting the tail to the item's candidate partners."""
    candidates = generate_candidate_pairs(basket_items, min_support)
    partner_items = basket_items.selectExpr("stratum", "basket_id", "item AS partner")
    return (
        skew_join(basket_items, candidates, "item")
        .join(partner_items, partner_items.columns, "left_semi")
        .groupBy("stratum", "basket_id", "item")
        .agg(sort_array(collect_list("partner")).alias("tail"))
        .selectExpr("stratum", "array(item) AS prefix", "tail", "1 AS weight")
    )


def frequent_itemsets(
    baskets: Baskets, support: int | RelativeSupport, max_size: int | None = None
) -> DataFrame:
    """Return (items, size, support) for every non-empty itemset meeting the minimum `support`."""
    return flatten_single_stratum(
        ItemsetMiner(baskets, [baskets.min_support(support)]).mine(max_size)
    )


def flatten_single_stratum(itemsets: DataFrame) -> DataFrame:
    """Convert single-stratum (items, supports) rows to (items, size, support)."""
    return itemsets.selectExpr("items", "size(items) AS size", "supports[0] AS support")
