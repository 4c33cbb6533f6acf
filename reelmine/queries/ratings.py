"""Data preparation queries for the rating log: splits, diffs, upserts and reshaping."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators import audience, ratings
from reelmine.plans.lineage import new_persistent_path
from reelmine.plans.tasks import union_all
from reelmine.queries.inputs import load_holdout
from reelmine.sinks.versions import publish
from reelmine.sources.dataset import Dataset
from reelmine.stores.ratings import RatingStore


def drop_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows usable for training: those with valid IDs and a finite rating."""
    return ratings.filter_valid_ratings(Dataset(spark, data_dir).table("ratings"))


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training split, ground truth split and invalid rows; return the two splits."""
    rated_pairs = load_holdout(spark, data_dir).pairs.filter("n_rows > 0")
    published_tables = publish(
        spark,
        output or new_persistent_path(spark, "holdout"),
        train=rated_pairs.filter("NOT held_out").drop("held_out"),
        truth=rated_pairs.filter("held_out").drop("held_out"),
        dropped=ratings.filter_invalid_ratings(
            Dataset(spark, data_dir).table("ratings")
        ),
    )
    splits = (
        published_tables[split].selectExpr("*", f"'{split}' AS side")
        for split in ("train", "truth")
    )
    return union_all(splits)


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test pairs by cold-start and ground truth status, which limit what can be scored."""
    return ratings.compute_holdout_coverage(load_holdout(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of users with ratings, rated movies and test movies."""
    dataset = Dataset(spark, data_dir)
    return ratings.get_distinct_entities(
        dataset.table("ratings"), dataset.table("test_pairs")
    )


def subtract_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in `rating_updates` that are not already in the rating log."""
    dataset = Dataset(spark, data_dir)
    return ratings.subtract_rows(
        dataset.table("rating_updates"), dataset.table("ratings")
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest ratings, upsert the updates, and return each row with its merge action."""
    dataset = Dataset(spark, data_dir)
    store = RatingStore(spark, output or new_persistent_path(spark, "current-ratings"))
    store.build(dataset.table("ratings"))
    return store.merge_and_report(dataset.table("rating_updates"))


def join_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interaction to its user's gender, producing one row per matching profile row."""
    dataset = Dataset(spark, data_dir)
    return ratings.join_user_attributes(
        dataset.table("ratings"), dataset.table("user_profiles")
    )


def movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's vector of training ratings by user, in chunks of up to 1,000."""
    return ratings.build_movie_vectors(load_holdout(spark, data_dir).train)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each user rated in the training set, including duplicates."""
    return ratings.build_user_histories(load_holdout(spark, data_dir))


def approx_movie_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches of each movie's raters and use them to estimate audience sizes."""
    yearly_sketches = audience.yearly_summaries(
        Dataset(spark, data_dir).table("ratings")
    )
    published_tables = publish(
        spark, output or new_persistent_path(spark, "audience"), yearly=yearly_sketches
    )
    return audience.estimate_audience(published_tables["yearly"])
