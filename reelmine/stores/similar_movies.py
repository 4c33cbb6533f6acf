"""Incremental maintenance of the movie similarity graph as ratings are added and updated."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.recommend.similarity import (
    MIN_SIMILARITY,
    symmetrize_pairs,
    find_similar_pairs,
)
from reelmine.plans.lineage import materialize, materialize_with_count
from reelmine.plans.skew import lookup
from reelmine.schemas import MOVIE_NEIGHBOR_KEYS
from reelmine.sinks.versions import Table
from reelmine.stores.ratings import RatingStore

_STATUS_EXPR = """CASE WHEN sim_before IS NULL THEN 'added' WHEN sim_after IS NULL THEN 'dropped'
    ELSE 'kept' END AS status"""


class SimilarMovieStore:
    """Stores, under `path`, links between movies whose correlation is above `min_sim`.

    Each link is stored once, with the smaller ID first. Deletes upsert a tombstone (null `sim`).
    """

    def __init__(self, spark: SparkSession, path: str, min_sim: float = MIN_SIMILARITY):
        self.min_sim = min_sim
        self._ratings = RatingStore(spark, f"{path}/ratings")
        self._links = Table(
            spark,
            f"{path}/links",
            "movie_id bigint, neighbor_id bigint, sim double",
            key=MOVIE_NEIGHBOR_KEYS,
        )

    def links(self) -> DataFrame:
        """Return (movie_id, neighbor_id, sim) for the current links, in both directions."""
        return symmetrize_pairs(self._live_links())

    def build(self, rating_log: DataFrame) -> None:
        """Initialize the store from a rating log."""
        version = self._ratings.build(rating_log)
        links = find_similar_pairs(self._ratings.table.read(), self.min_sim)
        self._links.replace(links, ratings_version=version.number)

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Apply a batch of ratings, recompute links for affected movies, and upsert the changes.

        Returns (movie_id, neighbor_id, sim_before, sim_after, status) for links present before or
        after the batch, in both directions, with a status of 'kept', 'added' or 'dropped'.
        """
        last_processed_version = self._links.require_latest().notes["ratings_version"]
        before = self._live_links().toDF(*MOVIE_NEIGHBOR_KEYS, "sim_before")
        version = self._ratings.merge(batch)

        # Includes changes from any refresh that was interrupted before committing its links.
        changed_ratings = self._ratings.table.read(after=last_processed_version)
        affected_movies, n_affected = materialize_with_count(
            changed_ratings.select("movie_id").distinct()
        )
        if not n_affected:
            unchanged_df = before.selectExpr("*", "sim_before AS sim_after")
            return symmetrize_pairs(unchanged_df).selectExpr("*", _STATUS_EXPR)

        ratings = materialize(self._ratings.table.read().drop("rated_at"))
        after = find_similar_pairs(ratings, self.min_sim, focus=affected_movies).toDF(
            *MOVIE_NEIGHBOR_KEYS, "sim_after"
        )
        joined_df = materialize(before.join(after, MOVIE_NEIGHBOR_KEYS, "full"))
        # A link missing from the recomputed pairs is dropped only if either movie was affected.
        affected_flags = {
            key: affected_movies.selectExpr(f"movie_id AS {key}", f"1 AS {key}_mark")
            for key in MOVIE_NEIGHBOR_KEYS
        }
        retained_sim_expr = (
            "if(coalesce(movie_id_mark, neighbor_id_mark) IS NULL, sim_before, NULL)"
        )
        unmatched_df = lookup(
            joined_df.filter("sim_after IS NULL"), **affected_flags
        ).selectExpr(*before.columns, f"{retained_sim_expr} AS sim_after")
        diff_df = joined_df.filter("sim_after IS NOT NULL").unionByName(
            materialize(unmatched_df)
        )
        updates_df = diff_df.filter("NOT sim_before <=> sim_after").select(
            *MOVIE_NEIGHBOR_KEYS, "sim_after"
        )
        self._links.add(
            updates_df.toDF(*MOVIE_NEIGHBOR_KEYS, "sim"), ratings_version=version.number
        )
        return symmetrize_pairs(diff_df).selectExpr("*", _STATUS_EXPR)

    def _live_links(self) -> DataFrame:
        return self._links.read().filter("sim IS NOT NULL")
