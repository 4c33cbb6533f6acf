"""Recommendations, similar movies and predictions with cold-start fallback from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
)

from reelmine.functions.numbers import clamp
from reelmine.functions.vectors import dot, elementwise
from reelmine.kernels.metrics import NegativeDot, SquaredDistance
from reelmine.operators.nearest import nearest
from reelmine.operators.recommend.als import FactorModel
from reelmine.operators.recommend.baseline import Baseline, clamp_rating
from reelmine.plans.lineage import materialize_with_metrics
from reelmine.plans.ranking import top_k
from reelmine.schemas import USER_MOVIE_KEYS


def recommend_by_factors(model: FactorModel, rated: DataFrame, n: int) -> DataFrame:
    """Return each user's exact top `n` movies not in `rated` as (user_id, rank, movie_id, score)."""
    users = model.users.select("user_id", "user_factors")
    return _recommend_top_unrated(
        users, model.movies.select("movie_id", "movie_factors"), rated, n
    )


def recommend_popular(baseline: Baseline, rated: DataFrame, n: int) -> DataFrame:
    """Recommend the `n` most rated movies to each user, excluding the pairs in `rated`.

    Returns (user_id, rank, movie_id, score).
    """
    users = baseline.users.selectExpr("user_id", "array(1D)")
    movies = baseline.movies.selectExpr("movie_id", "array(double(movie_n))")
    return _recommend_top_unrated(users, movies, rated, n)


def _recommend_top_unrated(
    users: DataFrame, movies: DataFrame, rated: DataFrame, n: int
) -> DataFrame:
    top_movies = nearest(
        users, movies, n, NegativeDot(), excluded=rated.select(*USER_MOVIE_KEYS)
    )
    return top_movies.selectExpr(
        "query_id AS user_id", "rank", "id AS movie_id", "0 - cost AS score"
    )


def similar_by_factors(model: FactorModel, n: int) -> DataFrame:
    """Find each movie's exact `n` nearest neighbors in the factor space.

    Returns (movie_id, rank, neighbor_id, cosine).
    """
    rank = model.settings.rank
    # The squared distance between unit vectors is 2 - 2 * cosine. Zero vectors are mapped to an
    # extra dimension so that their cosine with any nonzero vector is 0.
    unit_vector = array_append(
        elementwise("nvl(try_divide(movie_factors[{i}], length), 0)", rank),
        expr("double(length = 0)"),
    )
    movies, metrics = materialize_with_metrics(
        model.movies.withColumn(
            "length", sqrt(dot("movie_factors", "movie_factors", rank))
        ).select(
            "movie_id", unit_vector.alias("direction"), expr("length = 0 AS is_zero")
        ),
        n_zero=count_if("is_zero"),
    )
    queries = movies.filter("NOT is_zero").drop("is_zero")
    matches = nearest(
        queries, movies.drop("is_zero"), n, SquaredDistance(decimals=15), skip_self=True
    )
    cosine = clamp(expr("1 - cost / 2"), -1.0, 1.0)
    neighbors = matches.select("query_id", "rank", "id", cosine)
    if metrics["n_zero"]:
        neighbors = neighbors.union(_neighbors_of_zero_vectors(movies, n))
    return neighbors.toDF("movie_id", "rank", "neighbor_id", "cosine")


def _neighbors_of_zero_vectors(movies: DataFrame, n: int) -> DataFrame:
    """Return the smallest ids as each zero vector's neighbors, since all its cosines tie at 0."""
    smallest_ids = [
        row.movie_id
        for row in movies.select("movie_id").orderBy("movie_id").take(n + 1)
    ]
    candidates = (
        movies.filter("is_zero")
        .select(
            "movie_id",
            explode(lit(smallest_ids).cast("array<bigint>")).alias("neighbor_id"),
        )
        .filter("movie_id != neighbor_id")
    )
    ranked = top_k(candidates, ["movie_id"], ["neighbor_id"], n)
    return ranked.selectExpr("movie_id", "rank", "neighbor_id", "0D")


def predict_with_fallback(
    model: FactorModel, baseline: Baseline, pairs: DataFrame
) -> DataFrame:
    """Predict ratings, falling back to the baseline for cold-start pairs.

    Returns (user_id, movie_id, source, fallback, prediction).
    """
    fallbacks = baseline.predict(pairs).selectExpr(
        *USER_MOVIE_KEYS, "prediction AS fallback"
    )
    return model.predict(fallbacks).select(
        *USER_MOVIE_KEYS,
        expr("if(prediction IS NULL, 'baseline', 'als') AS source"),
        "fallback",
        coalesce(clamp_rating("prediction"), "fallback").alias("prediction"),
    )
