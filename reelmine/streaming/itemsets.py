"""Streaming jobs that update support counts as ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, inline, isnotnull

from reelmine.functions.times import utc_month
from reelmine.operators.itemsets.containment import Bundles, find_containing_baskets
from reelmine.operators.ratings import has_valid_ids
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import skew_join
from reelmine.sinks.versions import Table
from reelmine.streaming.job import StreamJob, is_new_batch


def _filter_timestamped_interactions(stream: DataFrame) -> DataFrame:
    return stream.filter(has_valid_ids() & isnotnull("rated_at"))


class BundleSupport(StreamJob):
    """Counts the users who rated every movie in each bundle, and reports when it became frequent.

    State is kept only for movies in a bundle. Each micro-batch updates three tables: users' first
    ratings, bundle completions that are new or have an earlier timestamp, and each bundle's support
    with its `min_support` earliest completions. Write volume therefore doesn't grow with support.
    """

    def __init__(
        self, spark: SparkSession, path: str, bundles: DataFrame, min_support: int
    ):
        super().__init__(spark, path)
        self._bundles = Bundles.of(bundles)
        self._min_support = min_support
        self._first_ratings = self.table(
            "first_ratings",
            "basket_id bigint, item bigint, at timestamp",
            ["basket_id", "item"],
        )
        self._completions = self.table(
            "completions",
            "set_id bigint, basket_id bigint, at timestamp",
            ["set_id", "basket_id"],
        )
        self._supports = self.table(
            "supports",
            "set_id bigint, support bigint, earliest array<struct<at timestamp, basket_id bigint>>",
            ["set_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        bundle_movies = materialize(
            self._bundles.members.selectExpr("item AS movie_id").distinct()
        )
        return (
            _filter_timestamped_interactions(stream)
            .join(bundle_movies, "movie_id", "left_semi")
            .groupBy(col("user_id").alias("basket_id"), col("movie_id").alias("item"))
            .agg(F.min("rated_at").alias("at"))
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        basket_items = _upsert_and_reread(self._first_ratings, batch, "basket_id")
        completions = find_containing_baskets(
            self._bundles.members, basket_items, F.max("at").alias("at")
        )
        key_cols = self._completions.key
        existing_df = self._completions.read().withColumnRenamed("at", "known_at")
        joined_df = skew_join(completions.drop("size"), existing_df, key_cols, "left")
        updates_df = materialize(joined_df.filter("NOT at <=> known_at"))
        # Write supports first: until they are committed, a replay must detect the same updates.
        if is_new_batch(self._supports, batch_id):
            self._supports.add(self._supports_after(updates_df), batch=batch_id)
        self._completions.add(updates_df)

    def _supports_after(self, updates_df: DataFrame) -> DataFrame:
        support_gains = updates_df.groupBy("set_id").agg(
            expr("count_if(known_at IS NULL) AS gain")
        )
        affected_bundles = materialize(
            skew_join(support_gains, self._supports.read(), "set_id", "left")
        )
        # Completion times only decrease, so only the stored top k and the updates are candidates.
        candidates_df = (
            affected_bundles.select("set_id", inline("earliest"))
            .unionByName(updates_df.drop("known_at"))
            .groupBy(*self._completions.key)
            .agg(F.min("at").alias("at"))
        )
        earliest_completions = (
            top_k(candidates_df, ["set_id"], ["at", "basket_id"], self._min_support)
            .groupBy("set_id")
            .agg(expr("collect_list(struct(at, basket_id)) AS earliest"))
        )
        support_counts = affected_bundles.selectExpr(
            "set_id", "nvl(support, 0) + gain AS support"
        )
        return support_counts.join(earliest_completions, "set_id")

    def result(self) -> DataFrame:
        """Return (bundle_id, support, reached_at) for bundles that meet the minimum support."""
        frequent_bundles = self._supports.read().filter(
            f"support >= {self._min_support}"
        )
        return self._bundles.named(
            frequent_bundles.selectExpr(
                "set_id", "support", "array_max(earliest).at AS reached_at"
            )
        )


def _upsert_and_reread(table: Table, df: DataFrame, group_col: str) -> DataFrame:
    """Upsert `df`, and return all current rows for the affected values of `group_col`."""
    was_empty = table.latest() is None
    upserted_df = table.scan(table.add(df))
    if was_empty:
        return upserted_df
    affected_groups = upserted_df.select(group_col).distinct()
    return materialize(skew_join(table.read(), affected_groups, group_col, "left_semi"))


class MonthlyFrequentMovies(StreamJob):
    """Counts distinct users per event-time month and movie. Late rows update past months.

    A user is new to a group if all their rows in it have the same batch timestamp, which Spark
    preserves on replay. Unlike `dropDuplicates`, this aggregation deduplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, percent: int):
        super().__init__(spark, path)
        self._percent = percent
        self._counts = self.table(
            "monthly_counts",
            "month string, is_total boolean, movie_id bigint, n_users bigint",
            ["month", "is_total", "movie_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Each row counts towards its movie and its month's total, so that one query and one commit
        # keep the two consistent.
        grouping_keys = expr(
            "stack(2, false, movie_id, true, 0L) AS (is_total, movie_id)"
        )
        return (
            _filter_timestamped_interactions(stream)
            .select(utc_month("rated_at").alias("month"), "user_id", grouping_keys)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self._counts.key, "user_id")
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = self._counts.key
        # Materialize replayed batches too, since evaluating a batch is what commits its state.
        new_user_counts = materialize(batch.filter("is_new").groupBy(*key_cols).count())
        if is_new_batch(self._counts, batch_id):
            joined_df = skew_join(
                new_user_counts, self._counts.read(), key_cols, "left"
            )
            updated_counts = joined_df.selectExpr(
                *key_cols, "nvl(n_users, 0) + count AS n_users"
            )
            self._counts.add(updated_counts, batch=batch_id)

    def result(self) -> DataFrame:
        """Return (month, movie_id, support, n_users) for each month's frequent movies."""
        counts = self._counts.read()
        movie_counts = counts.filter("NOT is_total").selectExpr(
            "month", "movie_id", "n_users AS support"
        )
        monthly_totals = counts.filter("is_total").select("month", "n_users")
        is_frequent = f"support * 100 >= n_users * {self._percent}"
        return skew_join(movie_counts, monthly_totals, "month").filter(is_frequent)
