"""Predict ratings from CSV files of ratings and test pairs, and report accuracy metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import JobOutput
from reelmine.operators.ratings import Holdout
from reelmine.operators.recommend.als import AlsSettings, FactorModel
from reelmine.operators.recommend.evaluation import accuracy
from reelmine.operators.recommend.item_cf import NEIGHBORS, ItemCF
from reelmine.operators.recommend.similarity import MIN_SIMILARITY
from reelmine.plans.lineage import scratch_scope
from reelmine.plans.tasks import run_concurrently
from reelmine.schemas import USER_MOVIE_KEYS
from reelmine.sinks.reports import write_accuracy_report, write_predictions
from reelmine.sinks.versions import VersionedFolder, write_table
from reelmine.sources.files import require_paths
from reelmine.sources.text import read_ratings, read_test_pairs


def run_item_cf(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output: str,
    neighbors: int = NEIGHBORS,
    min_sim: float = MIN_SIMILARITY,
) -> JobOutput:
    """Predict a rating for every distinct test pair using item-based collaborative filtering.

    Result columns: (user_id, movie_id, prediction, n_neighbors, rating).
    """
    if neighbors < 1 or not 0 <= min_sim <= 1:
        raise ValueError(
            f"need neighbors >= 1 and min_sim in 0..1, not {neighbors} and {min_sim}"
        )

    def fit_predict(holdout: Holdout) -> DataFrame:
        model = ItemCF.fit(holdout.train, min_sim, only_for=holdout.requests)
        predictions = model.predict(holdout.requests, neighbors)
        return predictions.select(
            *USER_MOVIE_KEYS, "prediction", "n_neighbors", "rating"
        )

    return _run_prediction_job(spark, ratings_path, test_path, output, fit_predict)


def run_als(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
) -> JobOutput:
    """Predict ratings for distinct test pairs using ALS, dropping cold-start users and movies.

    Result columns: (user_id, movie_id, prediction, rating).
    """

    def fit_predict(holdout: Holdout) -> DataFrame:
        predictions = FactorModel.fit(holdout.train, settings).predict(holdout.requests)
        return predictions.filter("prediction IS NOT NULL").select(
            *USER_MOVIE_KEYS, "prediction", "rating"
        )

    return _run_prediction_job(spark, ratings_path, test_path, output, fit_predict)


def _run_prediction_job(
    spark: SparkSession,
    ratings_path: str,
    test_path: str,
    output: str,
    fit_predict: Callable[[Holdout], DataFrame],
) -> JobOutput:
    """Write the `scored` table, the `predictions` CSV, the `accuracy` report and skipped lines."""
    require_paths(spark, ratings_path, test_path)
    with scratch_scope(spark), VersionedFolder(spark, output).new_version() as version:
        ratings, test_pairs = run_concurrently(
            spark,
            lambda: read_ratings(spark, ratings_path).set_aside(
                f"{version.path}/skipped_ratings"
            ),
            lambda: read_test_pairs(spark, test_path).set_aside(
                f"{version.path}/skipped_test_pairs"
            ),
        )
        scored = write_table(
            fit_predict(Holdout.split(ratings, test_pairs)), f"{version.path}/scored"
        )
        run_concurrently(
            spark,
            lambda: write_predictions(scored, f"{version.path}/predictions"),
            lambda: write_accuracy_report(accuracy(scored), f"{version.path}/accuracy"),
        )
    return JobOutput(version.path, scored)
