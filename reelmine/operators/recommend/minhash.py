"""Approximate search for highly similar movies using weighted MinHash with exact verification.

Each band splits the users randomly into two halves, and each movie samples one rater from each
half with probability proportional to the squared rating. Similar movies tend to sample the same
two raters. The two are always distinct, so a single busy user can't skew a bucket. The cost is
linear in the number of ratings, regardless of user history length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from reelmine.operators.recommend.cosine import (
    compute_movie_norms,
    compute_pair_cosines,
)
from reelmine.plans.lineage import materialize, materialize_with_count
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.skew import skew_join, estimate_num_tasks
from reelmine.plans.tasks import union_all

# A pair with cosine 0.7 collides in about one band in five, so 20 bands give about 99% recall.
NUM_BANDS = 20
_RATINGS_PER_CHUNK = 10_000


def approx_similar_movies(
    ratings: DataFrame, min_cosine: float, min_raters: int, bands: int = NUM_BANDS
) -> DataFrame:
    """Return (movie_id, neighbor_id, cosine) for pairs with a cosine above `min_cosine`.

    Both movies must have at least `min_raters` raters. A few pairs may be missed, but there are no
    false positives.
    """
    norms = materialize(
        compute_movie_norms(ratings).filter(f"n_raters >= {min_raters}")
    )
    entries, n_entries = materialize_with_count(skew_join(ratings, norms, "movie_id"))
    buckets = materialize(
        _drop_singleton_buckets(_assign_band_buckets(entries, n_entries, bands))
    )
    bucket_pairs = pairs_by_key(buckets, "bucket", ["movie_id"])
    candidates = union_all(
        pairs.selectExpr("a.movie_id", "b.movie_id AS neighbor_id")
        for pairs in (bucket_pairs, _find_dominant_rater_pairs(entries, min_cosine))
    )
    cosines = compute_pair_cosines(materialize(candidates.distinct()), entries, norms)
    return cosines.filter(col("cosine") > min_cosine)


def _find_dominant_rater_pairs(entries: DataFrame, min_cosine: float) -> DataFrame:
    """Find pairs that are similar through one common rater alone, which banding cannot detect.

    The product of that rater's two weights must exceed `min_cosine`. Pairs are therefore generated
    only if each weight times the rater's maximum weight exceeds `min_cosine`, and at least one
    weight exceeds its square root.
    """
    weights = entries.filter(f"abs(rating) > {min_cosine} * length").selectExpr(
        "xxhash64(user_id, rating > 0) AS bucket",
        "movie_id",
        "abs(rating) / length AS weight",
    )
    max_weights = weights.groupBy("bucket").agg(F.max("weight").alias("heaviest"))
    eligible_entries = (
        skew_join(weights, max_weights, "bucket")
        .filter(f"weight * heaviest > {min_cosine}")
        .selectExpr(*weights.columns, f"weight * weight > {min_cosine} AS is_heavy")
    )
    pairs = pairs_by_key(
        materialize(eligible_entries), "bucket", ["movie_id"], focus="is_heavy"
    )
    return pairs.filter(f"a.weight * b.weight > {min_cosine}")


def _assign_band_buckets(ratings: DataFrame, n_ratings: int, bands: int) -> DataFrame:
    """Return (bucket, movie_id) per band, sampling raters weighted by their squared rating."""
    uniform_expr = f"(shiftrightunsigned(draw, 11) + 1) / {2**53}D"
    sampled_raters = [
        expr(f"min_by(user_id, if(draw & 1 = {half}, arrival, NULL)) AS winner{half}")
        for half in (0, 1)
    ]

    def compute_buckets(partitioned_ratings: DataFrame) -> DataFrame:
        return (
            partitioned_ratings.selectExpr(
                "*", f"explode(sequence(1, {bands})) AS band"
            )
            .withColumn("draw", xxhash64("band", "user_id"))
            .withColumn("arrival", expr(f"-ln({uniform_expr}) / (rating * rating)"))
            .groupBy("movie_id", "band")
            .agg(*sampled_raters)
            .filter("winner0 IS NOT NULL AND winner1 IS NOT NULL")
            .selectExpr("xxhash64(band, winner0, winner1) AS bucket", "movie_id")
        )

    # Partition by movie so sampling is local. Only hot movies are salted and need a final merge.
    nonzero_ratings = ratings.filter("rating * rating > 0")
    n_tasks = estimate_num_tasks(ratings.sparkSession, n_ratings)
    is_hot = col("n_raters") > _RATINGS_PER_CHUNK
    salt = expr(f"pmod(hash(user_id), ceil(n_raters / {_RATINGS_PER_CHUNK}))")
    unsalted = nonzero_ratings.filter(~is_hot).repartition(n_tasks, "movie_id")
    salted = nonzero_ratings.filter(is_hot).repartition(n_tasks, "movie_id", salt)
    return compute_buckets(unsalted).union(compute_buckets(salted))


def _drop_singleton_buckets(buckets: DataFrame) -> DataFrame:
    """Drop single-movie buckets, which are the majority and cannot produce a pair."""
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    return buckets.withColumn("size", bucket_size).filter("size > 1").drop("size")
