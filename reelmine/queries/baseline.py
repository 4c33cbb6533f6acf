"""Queries for the baseline predictor: model parameters, predictions and error analysis."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.functions.numbers import round9
from reelmine.operators.recommend.baseline import Baseline, monthly_backtest
from reelmine.operators.recommend.evaluation import accuracy_by_slice, error
from reelmine.plans.lineage import new_persistent_path
from reelmine.queries.inputs import load_holdout
from reelmine.schemas import USER_MOVIE_KEYS
from reelmine.sinks import reports
from reelmine.sinks.versions import VersionedFolder
from reelmine.sources.dataset import Dataset


def _predict_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = load_holdout(spark, data_dir)
    return Baseline.fit(holdout.train).predict(holdout.requests)


def bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean of the training ratings and the bias of each user and movie."""
    return Baseline.fit(load_holdout(spark, data_dir).train).biases()


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each training rating separately on the global, movie and user means."""
    train = load_holdout(spark, data_dir).train
    return Baseline.fit(train).center(train)


def baseline_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's baseline, clamped prediction, actual rating and signed error."""
    return _predict_with_baseline(spark, data_dir).select(
        *USER_MOVIE_KEYS, "base", "prediction", "rating", round9(error()).alias("error")
    )


def baseline_accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline error metrics by user and movie activity level (cold, light or heavy)."""
    return accuracy_by_slice(_predict_with_baseline(spark, data_dir))


def baseline_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's error for a baseline trained only on earlier months."""
    return monthly_backtest(Dataset(spark, data_dir).table("ratings"))


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the baseline predictions as sorted CSV files and read them back."""
    with VersionedFolder(
        spark, output or new_persistent_path(spark, "predictions")
    ).new_version() as version:
        reports.write_predictions(
            _predict_with_baseline(spark, data_dir), f"{version.path}/predictions"
        )
    return reports.read_predictions(spark, f"{version.path}/predictions")
