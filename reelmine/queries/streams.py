"""Run streaming jobs until they have processed all available data in the dataset's tables.

Reusing the same `output` resumes a job, which then processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmine.functions.vectors import unpack_vector
from reelmine.operators.clustering.clusters import centroid_columns
from reelmine.operators.recommend.item_cf import ItemCF
from reelmine.plans.lineage import new_persistent_path
from reelmine.queries.inputs import load_all_ratings, load_holdout
from reelmine.queries.itemsets import BUNDLE_SUPPORT
from reelmine.schemas import POINT_DIMS
from reelmine.sinks.versions import VersionedFolder
from reelmine.sources.dataset import Dataset
from reelmine.streaming.clusters import GridSummaries
from reelmine.streaming.itemsets import BundleSupport, MonthlyFrequentMovies
from reelmine.streaming.models import ErrorMonitor, PredictionService, RunningBaseline
from reelmine.streaming.ratings import LatestRatings, RatingIngest


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating CSV lines and count the header, accepted and rejected lines per file."""
    job = RatingIngest(spark, output or new_persistent_path(spark, "rating-ingest"))
    return job.catch_up(Dataset(spark, data_dir).stream("rating_csv_lines"))


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest rating for each user-movie pair."""
    job = LatestRatings(spark, output or new_persistent_path(spark, "latest-ratings"))
    return job.catch_up(Dataset(spark, data_dir).stream("ratings"))


def stream_bias_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute the global mean rating and the user and movie biases."""
    job = RunningBaseline(
        spark, output or new_persistent_path(spark, "running-baseline")
    )
    return job.catch_up(Dataset(spark, data_dir).stream("ratings"))


def stream_bundle_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return bundles fully rated by at least five users, and when each reached that threshold."""
    dataset = Dataset(spark, data_dir)
    output = output or new_persistent_path(spark, "bundle-support")
    job = BundleSupport(spark, output, dataset.table("movie_bundles"), BUNDLE_SUPPORT)
    return job.catch_up(dataset.stream("ratings"))


def stream_monthly_frequent_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the movies rated each month by at least 2% of that month's active users."""
    job = MonthlyFrequentMovies(
        spark, output or new_persistent_path(spark, "monthly-movies"), percent=2
    )
    return job.catch_up(Dataset(spark, data_dir).stream("ratings"))


def stream_item_cf_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score streamed test pairs with a saved item-based CF model, training it first if missing."""
    output = output or new_persistent_path(spark, "prediction-service")
    model_path = f"{output}/model"
    if VersionedFolder(spark, model_path).latest() is None:
        ItemCF.fit(load_holdout(spark, data_dir).train).save(model_path)
    job = PredictionService(spark, output, ItemCF.load(spark, model_path))
    return job.catch_up(Dataset(spark, data_dir).stream("test_pairs"))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a baseline on the rating log and report daily error on new pairs in `rating_updates`."""
    output = output or new_persistent_path(spark, "error-monitor")
    job = ErrorMonitor(spark, output, load_all_ratings(spark, data_dir))
    return job.catch_up(Dataset(spark, data_dir).stream("rating_updates"))


def stream_micro_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the specimen count and centroid of each non-empty grid cell."""
    job = GridSummaries(spark, output or new_persistent_path(spark, "grid-summaries"))
    cell_summaries = job.catch_up(Dataset(spark, data_dir).stream("specimens"))
    return cell_summaries.select(
        *unpack_vector("cell", "g", POINT_DIMS),
        "cluster_id",
        "n",
        *centroid_columns(POINT_DIMS),
    )
