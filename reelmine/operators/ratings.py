"""Cleaning, deduplicating, splitting and reshaping a log of (user_id, movie_id, rating) rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    sort_array,
    struct,
)

from reelmine.functions.numbers import is_finite
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import collect_into_chunks
from reelmine.plans.skew import lookup, skew_join
from reelmine.schemas import USER_MOVIE_KEYS, PLACEHOLDER_ID

VECTOR_CHUNK_SIZE = 1000


def has_valid_ids() -> Column:
    """Check that neither id is null or the placeholder."""
    return expr(f"user_id != {PLACEHOLDER_ID} AND movie_id != {PLACEHOLDER_ID}")


def is_valid_rating() -> Column:
    """Check that both ids are valid and the rating is finite. Zero is a valid rating."""
    return has_valid_ids() & is_finite("rating")


def extract_interactions(rating_log: DataFrame) -> DataFrame:
    """Return (user_id, movie_id) for rows with valid ids and any rating, keeping duplicates."""
    return rating_log.filter(has_valid_ids()).select(*USER_MOVIE_KEYS)


def filter_valid_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the rows that are valid for training."""
    return rating_log.filter(is_valid_rating())


def filter_invalid_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_ratings` drops."""
    return rating_log.filter(~is_valid_rating().eqNullSafe(True))


def average_ratings(rating_log: DataFrame) -> DataFrame:
    """Average the valid ratings of each (user, movie) pair and materialize the result."""
    return materialize(
        filter_valid_ratings(rating_log)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(avg("rating").alias("rating"))
    )


def recency_sort_key() -> Column:
    """Return a key that orders a pair's rows by `rated_at` (nulls first), then by rating."""
    return struct("rated_at", "rating")


def get_latest_ratings(rating_log: DataFrame) -> DataFrame:
    """Return each pair's latest valid `rating` and `rated_at`, with its valid row count `n_rows`.

    Supports both batch and streaming DataFrames.
    """
    return (
        filter_valid_ratings(rating_log)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.max(recency_sort_key()).alias("latest"), count("*").alias("n_rows"))
        .select(*USER_MOVIE_KEYS, "latest.rating", "latest.rated_at", "n_rows")
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split by (user, movie) pair, so no held-out rating can leak into training.

    `pairs` has one row for each pair that is rated or held out: its mean `rating` (null if it has
    none), `n_rows` in the log, and whether it is `held_out`.
    """

    pairs: DataFrame

    @classmethod
    def split(cls, rating_log: DataFrame, test_pairs: DataFrame) -> "Holdout":
        """Clean, average and split the ratings in one shuffle, combining duplicates map-side."""
        rating_rows = filter_valid_ratings(rating_log).selectExpr(
            *USER_MOVIE_KEYS, "rating", "false AS held_out"
        )
        test_rows = extract_interactions(test_pairs).selectExpr(
            *USER_MOVIE_KEYS, "NULL AS rating", "true AS held_out"
        )
        pairs = (
            rating_rows.unionByName(test_rows)
            .groupBy(*USER_MOVIE_KEYS)
            .agg(
                avg("rating").alias("rating"),
                count("rating").alias("n_rows"),
                F.max("held_out").alias("held_out"),
            )
        )
        # Cluster similar rows so that the table and its downstream shuffles compress better.
        sorted_pairs = pairs.sortWithinPartitions(
            "rating", "held_out", "movie_id", "user_id"
        )
        return cls(materialize(sorted_pairs))

    @property
    def train(self) -> DataFrame:
        """The training ratings."""
        return self.pairs.filter("NOT held_out").select(*USER_MOVIE_KEYS, "rating")

    @property
    def requests(self) -> DataFrame:
        """The distinct test pairs, each with its ground-truth rating or null."""
        return self.pairs.filter("held_out").select(*USER_MOVIE_KEYS, "rating")

    @property
    def truth(self) -> DataFrame:
        """The test pairs that have a ground-truth rating."""
        return self.requests.filter("rating IS NOT NULL")


def compute_holdout_coverage(holdout: Holdout) -> DataFrame:
    """Count test pairs, users and movies by (user_known, movie_known, has_truth).

    All eight combinations are returned, including those with zero counts.
    """
    flag_cols = ["user_known", "movie_known", "has_truth"]
    users, movies = (
        holdout.train.selectExpr(f"{kind}_id", f"true AS {kind}_known").distinct()
        for kind in ("user", "movie")
    )
    counts = (
        lookup(holdout.requests, user_id=users, movie_id=movies)
        .withColumn("has_truth", isnotnull("rating"))
        .fillna(False, flag_cols)
        .groupBy(*flag_cols)
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
        )
    )
    combinations = counts.sparkSession.range(
        2 ** len(flag_cols), numPartitions=1
    ).selectExpr(
        *(f"getbit(id, {bit}) = 1 AS {name}" for bit, name in enumerate(flag_cols))
    )
    return combinations.join(counts, flag_cols, "left").fillna(0)


def get_distinct_entities(rating_log: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Return (kind, id) for each 'user' and 'movie' with a valid rating, and each 'test_movie'.

    Each input is scanned once.
    """
    entities = filter_valid_ratings(rating_log).selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id)"
    )
    test_movies = extract_interactions(test_pairs).selectExpr(
        "'test_movie'", "movie_id"
    )
    return entities.union(test_movies).toDF("kind", "id").distinct()


def subtract_rows(batch: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Return the rows of `batch` not in `rating_log`, using null-safe equality.

    Duplicates are kept. The log is first semi-joined to the batch, so a small batch doesn't cause
    the log to be shuffled.
    """
    row_struct = struct(*batch.columns).alias("row")
    batch_rows = batch.select(row_struct)
    existing_rows = skew_join(
        rating_log.select(row_struct), batch_rows.distinct(), "row", "left_semi"
    )
    return skew_join(batch_rows, existing_rows.distinct(), "row", "left_anti").select(
        "row.*"
    )


def join_user_attributes(rating_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one (user_id, movie_id, gender) row per interaction and matching profile row."""
    return skew_join(
        extract_interactions(rating_log),
        profiles.select("user_id", "gender"),
        "user_id",
    )


def build_movie_vectors(
    ratings: DataFrame, chunk_size: int = VECTOR_CHUNK_SIZE
) -> DataFrame:
    """Build each movie's sparse vector of user ratings.

    Vectors are chunked so that popular movies don't produce oversized rows.
    """
    return collect_into_chunks(
        ratings, "movie_id", ["user_id", "rating"], chunk_size
    ).selectExpr(
        "movie_id",
        "piece",
        "entries.user_id AS user_ids",
        "entries.rating AS user_ratings",
        "size",
    )


def build_user_histories(holdout: Holdout) -> DataFrame:
    """Build each user's sorted list of training movies, with one entry per log row.

    Duplicates are shuffled as counts and expanded only after aggregating to one row per user.
    """
    movie_ids_expr = "flatten(transform(rated, entry -> array_repeat(entry.movie_id, int(entry.n_rows))))"
    return (
        holdout.pairs.filter("NOT held_out")
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("movie_id", "n_rows"))).alias("rated"))
        .selectExpr(
            "user_id", f"{movie_ids_expr} AS movie_ids", "size(rated) AS n_movies"
        )
        .selectExpr("user_id", "movie_ids", "size(movie_ids) AS size", "n_movies")
    )
