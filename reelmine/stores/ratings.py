"""Storage for the latest rating per user and movie."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.ratings import get_latest_ratings, recency_sort_key
from reelmine.plans.skew import prefilter_by_keys, split_by_key_membership
from reelmine.schemas import USER_MOVIE_KEYS, RATING_LOG_SCHEMA
from reelmine.sinks.versions import Table, Version


class RatingStore:
    """Stores the latest rating for each (user, movie) pair in a table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, RATING_LOG_SCHEMA, key=USER_MOVIE_KEYS)

    def build(self, rating_log: DataFrame) -> Version:
        """Initialize the store from a rating log."""
        return self.table.replace(get_latest_ratings(rating_log))

    def merge(self, batch: DataFrame) -> Version:
        """Upsert a batch, writing only ratings that are new or more recent than the stored ones."""
        existing_df = self.table.read().select(
            *USER_MOVIE_KEYS, recency_sort_key().alias("stored")
        )
        candidates_df, _ = split_by_key_membership(
            prefilter_by_keys(existing_df, batch, USER_MOVIE_KEYS),
            batch,
            USER_MOVIE_KEYS,
        )
        joined_df = get_latest_ratings(batch).join(
            candidates_df, USER_MOVIE_KEYS, "left"
        )
        updates_df = joined_df.filter(
            joined_df.stored.isNull() | (recency_sort_key() > joined_df.stored)
        )
        return self.table.add(updates_df)

    def merge_and_report(self, batch: DataFrame) -> DataFrame:
        """Run `merge`, and return all current ratings with `action`: inserted, updated or kept."""
        existing_df = self.table.read().select(
            *USER_MOVIE_KEYS, recency_sort_key().alias("old")
        )
        updates_df = self.table.scan(self.merge(batch)).select(
            *USER_MOVIE_KEYS, recency_sort_key().alias("new")
        )
        return existing_df.join(updates_df, USER_MOVIE_KEYS, "full").selectExpr(
            *USER_MOVIE_KEYS,
            "coalesce(new, old).rating AS rating",
            "coalesce(new, old).rated_at AS rated_at",
            """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated'
            END AS action""",
        )
