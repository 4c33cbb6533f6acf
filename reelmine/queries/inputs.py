"""Loaders for the cleaned ratings shared by many queries."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.ratings import Holdout, average_ratings
from reelmine.sources.dataset import Dataset


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Load the ratings and split them into train and test sets using the dataset's test pairs."""
    dataset = Dataset(spark, data_dir)
    return Holdout.split(dataset.table("ratings"), dataset.table("test_pairs"))


def load_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the average rating for each (user, movie) pair, without a holdout split."""
    return average_ratings(Dataset(spark, data_dir).table("ratings"))
