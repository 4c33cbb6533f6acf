"""Hierarchical clustering of movies that the same users rate above or below the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import sqrt

from reelmine.functions.vectors import dot, elementwise
from reelmine.operators.clustering.agglomerate import agglomerate
from reelmine.operators.clustering.clusters import singleton_clusters
from reelmine.operators.recommend.als import AlsSettings, FactorModel
from reelmine.operators.recommend.baseline import Baseline
from reelmine.plans.lineage import materialize
from reelmine.schemas import USER_MOVIE_KEYS

# Keep the rank low: in high dimensions, centroid linkage produces one dominant cluster.
TASTE_SETTINGS = AlsSettings(rank=4, reg=0.1)


def taste_hierarchy(
    ratings: DataFrame, levels: dict[str, int], settings: AlsSettings = TASTE_SETTINGS
) -> DataFrame:
    """Return (movie_id, n_ratings, direction) plus one cluster id column per level.

    `levels` maps column names to cluster counts. All levels are cuts of one tree, so they nest.
    ALS factors are fitted on baseline residuals, because factors of raw ratings mostly capture
    overall movie quality. They are L2-normalized into `direction`, because their norm mostly
    reflects how often a movie was rated.
    """
    predictions = Baseline.fit(ratings).predict(ratings)
    residuals = materialize(
        predictions.selectExpr(*USER_MOVIE_KEYS, "rating - base AS rating")
    )
    movies = FactorModel.fit(residuals, settings).movies
    norm = sqrt(dot("movie_factors", "movie_factors", settings.rank))
    unit_vector = elementwise(
        "nvl(try_divide(movie_factors[{i}], length), 0)", settings.rank
    )
    points = movies.withColumn("length", norm).select(
        "movie_id", "movie_n", unit_vector
    )
    points = points.toDF("point_id", "n_ratings", "features")

    tree = agglomerate(singleton_clusters(points), min(levels.values()))
    return tree.assign_levels(
        points.toDF("movie_id", "n_ratings", "direction"), "movie_id", levels
    )
