"""The baseline predictor: user mean + movie mean - global mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from reelmine.functions.numbers import clamp, round9
from reelmine.functions.times import utc_month
from reelmine.operators.ratings import filter_valid_ratings
from reelmine.operators.recommend.evaluation import rmse
from reelmine.plans.lineage import materialize, materialize_with_metrics
from reelmine.plans.skew import lookup, skew_join
from reelmine.plans.tasks import map_concurrently
from reelmine.schemas import MAX_RATING, MIN_RATING, USER_MOVIE_KEYS


def clamp_rating(value: Column | str) -> Column:
    """Clamp a prediction to the rating scale."""
    return clamp(value, MIN_RATING, MAX_RATING)


def _unclamped_prediction(global_mean: Column) -> Column:
    """Return the unclamped prediction; an unknown user or movie adds no bias."""
    user_mean, movie_mean = (
        coalesce(name, global_mean) for name in ("user_mean", "movie_mean")
    )
    return user_mean + movie_mean - global_mean


@dataclass(frozen=True)
class Baseline:
    """A baseline model with the global mean and materialized per-user and per-movie means.

    `users` is (user_id, user_n, user_mean) and `movies` is (movie_id, movie_n, movie_mean).
    `mean` is None if there is no training data.
    """

    mean: float | None
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "Baseline":
        """Fit to a materialized ratings table, using two aggregations that combine map-side."""

        def compute_means(kind: str) -> tuple[DataFrame, dict]:
            means = ratings.groupBy(f"{kind}_id").agg(
                count("*").alias(f"{kind}_n"), avg("rating").alias(f"{kind}_mean")
            )
            global_mean = expr(
                f"try_divide(sum({kind}_n * {kind}_mean), sum({kind}_n))"
            )
            return materialize_with_metrics(means, mean=global_mean)

        (users, _), (movies, metrics) = map_concurrently(
            ratings.sparkSession, compute_means, ["user", "movie"]
        )
        return cls(metrics["mean"], users, movies)

    @property
    def global_mean(self) -> Column:
        """The global mean as a literal column."""
        return lit(self.mean).cast("double")

    def biases(self) -> DataFrame:
        """Return (kind, id, n, global_mean, bias) for every 'user' and 'movie', without shrinkage."""
        means = self.users.selectExpr("'user'", "*").union(
            self.movies.selectExpr("'movie'", "*")
        )
        bias = round9(col("mean") - self.global_mean)
        return (
            means.toDF("kind", "id", "n", "mean")
            .withColumns({"global_mean": self.global_mean, "bias": bias})
            .drop("mean")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `base`, its clamped form `prediction`, and the training counts user_n and movie_n."""
        unclamped = _unclamped_prediction(self.global_mean)
        return (
            lookup(pairs, user_id=self.users, movie_id=self.movies)
            .select(*pairs.columns, "user_n", "movie_n", unclamped.alias("base"))
            .fillna(0, ["user_n", "movie_n"])
            .withColumn("prediction", clamp_rating("base"))
        )

    def center(self, ratings: DataFrame) -> DataFrame:
        """Add each rating's deviation from the global, movie and user means."""
        deviations = [
            round9(expr(f"rating - {level}_mean")).alias(f"minus_{level}")
            for level in ("global", "movie", "user")
        ]
        with_means = lookup(ratings, user_id=self.users, movie_id=self.movies)
        return with_means.withColumn("global_mean", self.global_mean).select(
            *USER_MOVIE_KEYS, "rating", *deviations
        )


def monthly_backtest(rating_log: DataFrame) -> DataFrame:
    """Evaluate each month against a baseline trained on all earlier months.

    Returns (month, n_train, n, n_cold, rmse). The baselines are derived from running totals, so no
    model is fitted per month, and the windows run over monthly totals rather than single ratings.
    """
    ratings = (
        filter_valid_ratings(rating_log)
        .filter("rated_at IS NOT NULL")
        .select(*USER_MOVIE_KEYS, "rating", utc_month("rated_at").alias("month"))
    )
    keys_by_level = {"global": [], "user": ["user_id"], "movie": ["movie_id"]}
    prior_stats = map_concurrently(
        rating_log.sparkSession,
        lambda level: _compute_prior_month_stats(ratings, level, keys_by_level[level]),
        keys_by_level,
    )
    for keys, stats in zip(keys_by_level.values(), prior_stats):
        ratings = skew_join(
            ratings, stats, [*keys, "month"], "left" if keys else "inner"
        )
    return (
        ratings.withColumn(
            "prediction", clamp_rating(_unclamped_prediction(col("global_mean")))
        )
        .groupBy("month", col("global_n").alias("n_train"))
        .agg(
            count("*").alias("n"),
            expr("count_if(user_mean IS NULL OR movie_mean IS NULL) AS n_cold"),
            rmse().alias("rmse"),
        )
    )


def _compute_prior_month_stats(
    ratings: DataFrame, level: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the rating count and mean over all prior months, for each key and month.

    Each key's first month is omitted.
    """
    prior_months = (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count, prior_sum = (
        F.sum(column).over(prior_months) for column in ("n", "total")
    )
    return materialize(
        ratings.groupBy(*keys, "month")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .select(
            *keys,
            "month",
            prior_count.alias(f"{level}_n"),
            (prior_sum / prior_count).alias(f"{level}_mean"),
        )
        .filter(f"{level}_n IS NOT NULL")
    )
