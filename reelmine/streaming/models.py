"""Streaming jobs for training, serving and monitoring rating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from reelmine.functions.times import utc_day
from reelmine.operators.ratings import extract_interactions, filter_valid_ratings
from reelmine.operators.recommend.baseline import Baseline
from reelmine.operators.recommend.evaluation import (
    BUCKET_COLUMNS,
    bucket_counts,
    squared_error,
)
from reelmine.operators.recommend.item_cf import ItemCF
from reelmine.plans.lineage import materialize
from reelmine.plans.skew import skew_join
from reelmine.schemas import USER_MOVIE_KEYS
from reelmine.streaming.job import StreamJob, is_new_batch


class RunningBaseline(StreamJob):
    """Maintains running user and movie means over all valid ratings, without deduplication.

    Stores means rather than biases, since every rating changes the global mean and thus all biases.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._means = self.table(
            "means", "kind string, id bigint, n bigint, mean double", ["kind", "id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_ratings(stream_df)
            .selectExpr(
                "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)", "rating"
            )
            .groupBy("kind", "id")
            .agg(count("*").alias("n"), avg("rating").alias("mean"))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._means.add(batch_df)

    def model(self) -> Baseline:
        """Return the baseline model as of the last committed batch."""
        means = self._means.read()
        user_means, movie_means = (
            means.filter(col("kind") == kind)
            .drop("kind")
            .toDF(f"{kind}_id", f"{kind}_n", f"{kind}_mean")
            for kind in ("user", "movie")
        )
        global_mean = movie_means.selectExpr(
            "try_divide(sum(movie_n * movie_mean), sum(movie_n))"
        )
        return Baseline(global_mean.first()[0], user_means, movie_means)

    def result(self) -> DataFrame:
        """Return the user and movie biases as (kind, id, n, global_mean, bias)."""
        return self.model().biases()


class PredictionService(StreamJob):
    """Appends one prediction per valid (user_id, movie_id) request, using a fixed ItemCF model."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, model: ItemCF):
        super().__init__(spark, path)
        self._model = model
        self.answers = self.table(
            "answers", "user_id bigint, movie_id bigint, prediction double"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_interactions(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.answers, batch_id):
            scored_pairs = self._model.predict(materialize(batch_df.distinct()))
            predictions = scored_pairs.select(*USER_MOVIE_KEYS, "prediction")
            self.answers.add(
                skew_join(batch_df, predictions, USER_MOVIE_KEYS), batch=batch_id
            )

    def result(self) -> DataFrame:
        """Return (user_id, movie_id, prediction, n_requests) for each requested pair."""
        return (
            self.answers.read()
            .groupBy(*USER_MOVIE_KEYS)
            .agg(
                F.max("prediction").alias("prediction"), count("*").alias("n_requests")
            )
        )


class ErrorMonitor(StreamJob):
    """Tracks a fixed baseline's error per UTC day on user-movie pairs not seen in training."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, train_df: DataFrame):
        super().__init__(spark, path)
        self._trained_pairs = train_df.select(*USER_MOVIE_KEYS)
        self._baseline = Baseline.fit(train_df)
        bucket_schema = ", ".join(f"{name} bigint" for name in BUCKET_COLUMNS)
        self._days = self.table(
            "daily_errors",
            f"day date, n bigint, n_cold bigint, sse double, {bucket_schema}",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df).filter("rated_at IS NOT NULL")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self._days, batch_id):
            return
        batch_metrics = (
            self._baseline.predict(
                skew_join(batch_df, self._trained_pairs, USER_MOVIE_KEYS, "left_anti")
            )
            .groupBy(utc_day("rated_at").alias("day"))
            .agg(
                count("*").alias("n"),
                expr("count_if(user_n = 0 OR movie_n = 0) AS n_cold"),
                F.sum(squared_error()).alias("sse"),
                *bucket_counts(),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_metrics.columns if name != "day"
        ]
        daily_metrics = (
            self._days.read().unionByName(batch_metrics).groupBy("day").agg(*sum_exprs)
        )
        self._days.replace(daily_metrics, batch=batch_id)

    def result(self) -> DataFrame:
        """Return the daily error metrics as (day, n, n_cold, rmse, n0 ... n4)."""
        return self._days.read().selectExpr(
            "day", "n", "n_cold", "sqrt(sse / n) AS rmse", *BUCKET_COLUMNS
        )
