"""Parse the dataset's text files into typed tables and quarantine rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelmine.functions.vectors import unpack_vector
from reelmine.plans.lineage import new_persistent_path
from reelmine.schemas import USER_MOVIE_KEYS, POINT_DIMS
from reelmine.sinks.versions import publish
from reelmine.sources import text
from reelmine.sources.dataset import Dataset


def _get_parsed_rows(load_result: text.LoadResult, output: str | None) -> DataFrame:
    spark = load_result.rows.sparkSession
    publish(
        spark,
        output or new_persistent_path(spark, "loading"),
        rejected=load_result.rejected,
    )
    return load_result.rows


def read_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read user-movie interactions from the '::'-delimited rating files."""
    files = Dataset(spark, data_dir).text_files("rating_dat_lines")
    return _get_parsed_rows(text.read_interactions(spark, files), output)


def read_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read user IDs and genders from the '::'-delimited user files."""
    files = Dataset(spark, data_dir).text_files("user_dat_lines")
    return _get_parsed_rows(text.read_users(spark, files), output)


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read ratings from the rating CSV files."""
    files = Dataset(spark, data_dir).text_files("rating_csv_lines")
    return _get_parsed_rows(text.read_ratings(spark, files), output)


def read_test_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read distinct user-movie pairs from the test CSV files, with a line count for each."""
    files = Dataset(spark, data_dir).text_files("test_csv_lines")
    pairs = _get_parsed_rows(text.read_test_pairs(spark, files), output)
    return pairs.groupBy(*USER_MOVIE_KEYS).agg(count("*").alias("n_lines"))


def read_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read labelled points from the specimen files, assigning IDs in input order."""
    files = Dataset(spark, data_dir).text_files("specimen_lines", keep_order=True)
    points = _get_parsed_rows(text.read_points(spark, files), output)
    return points.select(
        "point_id", *unpack_vector("features", "x", POINT_DIMS), "label"
    )
