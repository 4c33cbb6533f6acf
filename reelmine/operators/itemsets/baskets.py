"""Baskets built from (user_id, movie_id) interactions, grouped by user or by movie."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_distinct,
    lit,
    size,
    sort_array,
)

from reelmine.operators.ratings import VECTOR_CHUNK_SIZE
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import collect_into_chunks
from reelmine.plans.skew import skew_join, estimate_num_tasks


@dataclass(frozen=True)
class RelativeSupport:
    """A minimum support expressed as a percentage of the basket count."""

    value: int | Fraction

    def __post_init__(self):
        if not 0 < self.value <= 100:
            raise ValueError(
                f"a percentage must be above 0 and at most 100, not {self.value}"
            )

    def of(self, n_baskets: int) -> int:
        """Return the absolute support, rounded up using exact arithmetic, with a minimum of 1."""
        return max(1, math.ceil(Fraction(n_baskets * self.value, 100)))


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets in long format: `cells` holds distinct (stratum, basket_id, item) rows.

    No row holds a whole basket, so basket size is unbounded. Strata, numbered from 0, are groups
    of baskets that are counted separately in one mining run, such as two segments.
    """

    cells: DataFrame
    n_strata: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket: str = "user_id",
        item: str = "movie_id",
        stratum: str = "0",
        n_strata: int = 1,
    ) -> "Baskets":
        """Build baskets from SQL expressions over `df`; defaults to one movie basket per user."""
        basket_items = df.selectExpr(
            f"int({stratum}) AS stratum",
            f"bigint({basket}) AS basket_id",
            f"bigint({item}) AS item",
        )
        return cls(materialize(basket_items.distinct()), n_strata)

    @classmethod
    def by_segment(
        cls, interactions: DataFrame, profiles: DataFrame, genders: Sequence[str]
    ) -> "Baskets":
        """Build each user's movie basket in every listed gender stratum matching their profiles."""
        stratum = array_position(lit(list(genders)), col("gender")) - 1
        user_strata = profiles.filter(col("gender").isin(*genders)).select(
            "user_id", stratum.alias("stratum")
        )
        # The join tasks also hold all of their distinct output rows in memory.
        n_tasks = estimate_num_tasks(interactions.sparkSession, interactions.count())
        stratified = skew_join(
            interactions, user_strata.distinct(), "user_id", n_tasks=n_tasks
        )
        return cls.of(stratified, stratum="stratum", n_strata=len(genders))

    @cached_property
    def counts(self) -> list[int]:
        """The number of baskets in each stratum."""
        by_stratum = dict(
            self.cells.groupBy("stratum").agg(count_distinct("basket_id")).collect()
        )
        return [by_stratum.get(stratum, 0) for stratum in range(self.n_strata)]

    @property
    def total(self) -> int:
        """The number of baskets across all strata."""
        return sum(self.counts)

    def min_support(self, support: int | RelativeSupport) -> int:
        """Resolve an absolute or relative minimum support to a basket count."""
        return (
            support.of(self.total) if isinstance(support, RelativeSupport) else support
        )

    def as_arrays(self) -> DataFrame:
        """Return (basket_id, items, size), one sorted array per basket; see also `as_pieces`."""
        items = sort_array(collect_list("item")).alias("items")
        return (
            self.cells.groupBy("basket_id").agg(items).withColumn("size", size("items"))
        )

    def as_pieces(self, chunk_size: int = VECTOR_CHUNK_SIZE) -> DataFrame:
        """Return (basket_id, piece, items, size), chunking baskets that may not fit in one row."""
        return collect_into_chunks(
            self.cells, "basket_id", ["item"], chunk_size
        ).selectExpr("basket_id", "piece", "entries.item AS items", "size")


def filter_by_gender(
    interactions: DataFrame, profiles: DataFrame, gender: str
) -> DataFrame:
    """Filter interactions to users with at least one profile row exactly matching `gender`."""
    user_ids = profiles.filter(col("gender") == gender).select("user_id").distinct()
    return skew_join(interactions, user_ids, "user_id", "left_semi")


@dataclass(frozen=True)
class MiningCase:
    """A predefined mining configuration: a gender filter plus the basket and item columns."""

    number: int
    gender: str
    basket: str
    item: str

    def baskets(self, interactions: DataFrame, profiles: DataFrame) -> Baskets:
        """Build the baskets for this case."""
        return Baskets.of(
            filter_by_gender(interactions, profiles, self.gender),
            self.basket,
            self.item,
        )

    def report_name(self, min_support: int) -> str:
        """Return the report name for this case."""
        return f"case{self.number}_{min_support}"


MOVIE_SETS = MiningCase(1, gender="M", basket="user_id", item="movie_id")
USER_GROUPS = MiningCase(2, gender="F", basket="movie_id", item="user_id")
CASES = {case.number: case for case in (MOVIE_SETS, USER_GROUPS)}
