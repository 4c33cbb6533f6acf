"""Cosine similarity of movies' full rating vectors, treating missing ratings as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
)

from reelmine.functions.numbers import round9
from reelmine.operators.recommend.similarity import (
    symmetrize_pairs,
    get_co_ratings,
    aggregate_co_rated_pairs,
)
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import lookup, skew_join
from reelmine.plans.tasks import run_concurrently
from reelmine.schemas import MOVIE_NEIGHBOR_KEYS, USER_MOVIE_KEYS

# Vectors with at most this many entries are collected into a single row.
SHORT_VECTOR_THRESHOLD = 64
_POSTING_LIST_KEYS = ["user_id", "sign"]


def compute_movie_norms(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count and L2 norm as (movie_id, n_raters, length)."""
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_raters"), expr("sqrt(sum(rating * rating)) AS length")
    )


def compute_pair_cosines(
    pairs: DataFrame, ratings: DataFrame, norms: DataFrame
) -> DataFrame:
    """Add a `cosine` column to materialized, distinct (movie_id, neighbor_id) rows.

    The dot product of two short vectors is computed within a row; other pairs join on their
    common raters. The cosine is 0 if either vector is zero.
    """
    movie_vectors = materialize(_with_short_vectors(norms, ratings))
    neighbor_vectors = movie_vectors.toDF(
        "neighbor_id", *(f"their_{name}" for name in movie_vectors.columns[1:])
    )
    rating_expr = "{0}ratings[array_position({0}raters, rater) - 1]".format
    dot_product_expr = f"""aggregate(array_intersect(raters, their_raters), 0D,
        (total, rater) -> total + {rating_expr("")} * {rating_expr("their_")})"""
    scored, metrics = materialize_with_metrics(
        lookup(pairs, movie_id=movie_vectors, neighbor_id=neighbor_vectors).select(
            *pairs.columns,
            _cosine(dot_product_expr),
            expr(
                f"greatest(n_raters, their_n_raters, 0) > {SHORT_VECTOR_THRESHOLD} AS is_long"
            ),
        ),
        n_long=count_if("is_long"),
    )
    short_pairs = scored.filter("NOT is_long").drop("is_long")
    if not metrics["n_long"]:
        return short_pairs
    long_pairs = scored.filter("is_long").select(*pairs.columns)
    return short_pairs.unionByName(_cosines_by_lookup(long_pairs, ratings, norms))


def _cosine(dot_product_expr: str) -> Column:
    return round9(
        expr(f"nvl(try_divide({dot_product_expr}, length * their_length), 0)")
    ).alias("cosine")


def _with_short_vectors(norms: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the parallel arrays `raters` and `ratings`, which are null for long vectors."""
    long_vector_ids = materialize(
        norms.filter(f"n_raters > {SHORT_VECTOR_THRESHOLD}").select("movie_id")
    )
    vectors = (
        skew_join(
            ratings.filter("user_id IS NOT NULL"),
            long_vector_ids,
            "movie_id",
            "left_anti",
        )
        .repartition("movie_id")
        .groupBy("movie_id")
        .agg(collect_list(struct("user_id", "rating")).alias("entries"))
        .selectExpr(
            "movie_id", "entries.user_id AS raters", "entries.rating AS ratings"
        )
    )
    return norms.join(vectors, "movie_id", "left")


def _cosines_by_lookup(
    pairs: DataFrame, ratings: DataFrame, norms: DataFrame
) -> DataFrame:
    dot_products = (
        get_co_ratings(pairs, ratings, norms.drop("length"))
        .groupBy(*MOVIE_NEIGHBOR_KEYS)
        .agg(expr("sum(rating * neighbor_rating) AS product"))
    )
    neighbor_norms = norms.selectExpr(
        "movie_id AS neighbor_id", "length AS their_length"
    )
    return (
        lookup(pairs, movie_id=norms, neighbor_id=neighbor_norms)
        .join(dot_products, MOVIE_NEIGHBOR_KEYS, "left")
        .select(*pairs.columns, _cosine("product"))
    )


def find_cosine_neighbors(ratings: DataFrame, k: int) -> DataFrame:
    """Find each movie's exact `k` nearest neighbors among movies that share a rater with it.

    Returns (movie_id, rank, neighbor_id, cosine, n_common).

    Candidates come from `aggregate_co_rated_pairs`, and each task emits only its top `k` per movie.
    This omits most of the many pairs whose only common rater is a busy user. Their cosine is the
    product of that user's two normalized ratings, so each movie only needs the top of its busy
    raters' posting lists, sorted by normalized rating. An upper bound per movie and rater then
    verifies that no pruned candidate can affect the result. Where one could, because of negative
    ratings or rounding ties, the rest of the posting list is searched too.
    """
    sums, normalized_ratings = aggregate_co_rated_pairs(
        ratings, min_raters=1, unit_length=True
    )
    entries = normalized_ratings.selectExpr(
        *USER_MOVIE_KEYS, "int(sign(rating)) AS sign", "abs(rating) AS weight"
    )
    # Build one posting list per sign: negative entries rank neighbors in reverse, and zeros tie.
    lists = skew_join(
        normalized_ratings, entries.select(*_POSTING_LIST_KEYS).distinct(), "user_id"
    ).selectExpr(
        *_POSTING_LIST_KEYS, "movie_id AS neighbor_id", "sign * rating + 0D AS strength"
    )

    def get_top_co_rated_pairs() -> DataFrame:
        may_be_overestimated = expr("n_common > 1 AND n_opposed > 0 AS is_spoiled")
        pairs = symmetrize_pairs(
            sums.select(
                *MOVIE_NEIGHBOR_KEYS,
                _to_fixed_point("sxy"),
                "n_common",
                may_be_overestimated,
            )
        )
        # Always keep pairs that a single rater may overestimate, so the exact score takes precedence.
        keyed_pairs = pairs.selectExpr(
            "*", "if(is_spoiled, neighbor_id, NULL) AS own"
        ).drop("is_spoiled")
        top_pairs = top_k(
            keyed_pairs, ["movie_id", "own"], [desc("billionths"), "neighbor_id"], k
        )
        return materialize(
            top_pairs.withColumn("is_spoiled", isnotnull("own")).drop("own", "rank")
        )

    def get_top_postings_and_bounds() -> tuple[DataFrame, DataFrame]:
        ranked_postings = materialize(
            top_k(lists, _POSTING_LIST_KEYS, [desc("strength"), "neighbor_id"], k + 1)
        )
        return ranked_postings, _with_upper_bounds(
            entries, lists, ranked_postings.filter(f"rank = {k + 1}")
        )

    co_rated_pairs, (top_postings, bounded_entries) = run_concurrently(
        ratings.sparkSession, get_top_co_rated_pairs, get_top_postings_and_bounds
    )
    exact_pairs = co_rated_pairs.drop("is_spoiled")

    def score_single_rater_pairs(
        query_entries: DataFrame, postings: DataFrame, condition: str = "true"
    ) -> DataFrame:
        return (
            skew_join(query_entries, postings, _POSTING_LIST_KEYS)
            .withColumn("cosine", round9(expr("weight * strength")))
            .filter(f"movie_id != neighbor_id AND {condition}")
            .select(
                *MOVIE_NEIGHBOR_KEYS,
                _to_fixed_point("cosine"),
                lit(1).alias("n_common"),
            )
        )

    single_rater_candidates = score_single_rater_pairs(
        bounded_entries, top_postings, "cosine >= nvl(expected, -1)"
    )
    ranked = materialize(
        _rank_candidates(exact_pairs.union(single_rater_candidates), k)
    )
    neighbors = _decode_cosine(ranked)
    unresolved, n_unresolved = materialize_with_count(
        _filter_unresolved_entries(bounded_entries, neighbors.filter(f"rank = {k}"))
    )
    if not n_unresolved:
        return neighbors
    unresolved_movies = materialize(unresolved.select("movie_id").distinct())
    depth = (
        k
        + 1
        + _max_overestimated_neighbors(
            unresolved_movies, co_rated_pairs.filter("is_spoiled")
        )
    )
    extra_candidates = score_single_rater_pairs(
        unresolved, _within_reach(lists, unresolved, depth)
    )
    existing_candidates = exact_pairs.union(ranked.drop("rank")).join(
        unresolved_movies, "movie_id", "left_semi"
    )
    resolved = ranked.join(unresolved_movies, "movie_id", "left_anti")
    return _decode_cosine(
        resolved.union(_rank_candidates(existing_candidates.union(extra_candidates), k))
    )


def _to_fixed_point(cosine_col: str) -> Column:
    """Encode a cosine as a fixed-point integer with nine decimals, halving its shuffle size."""
    return expr(f"bigint(rint({cosine_col} * 1e9)) AS billionths")


def _decode_cosine(ranked: DataFrame) -> DataFrame:
    cosine_expr = "billionths / 1e9 AS cosine"
    return ranked.selectExpr("movie_id", "rank", "neighbor_id", cosine_expr, "n_common")


def _max_overestimated_neighbors(
    movies: DataFrame, overestimated_pairs: DataFrame
) -> int:
    """Return the maximum number of neighbors per movie that a single rater may overestimate."""
    neighbor_counts = (
        overestimated_pairs.groupBy("movie_id")
        .count()
        .join(movies, "movie_id", "left_semi")
    )
    return neighbor_counts.agg(F.max("count")).first()[0] or 0


def _within_reach(lists: DataFrame, unresolved: DataFrame, depth: int) -> DataFrame:
    """Keep the first `depth` ids per list and strength that meet an unresolved entry's `floor`."""
    thresholds = unresolved.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min("floor").alias("least_floor")
    )
    eligible_postings = skew_join(lists, thresholds, _POSTING_LIST_KEYS).filter(
        "strength >= least_floor"
    )
    return top_k(
        eligible_postings, [*_POSTING_LIST_KEYS, "strength"], ["neighbor_id"], depth
    ).select(*lists.columns)


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs, keeping the row with the most raters, and return the top `k` per movie."""
    pairs = (
        candidates.repartition("movie_id")
        .groupBy(*MOVIE_NEIGHBOR_KEYS)
        .agg(expr("max_by(billionths, n_common)"), F.max("n_common"))
        .toDF(*candidates.columns)
    )
    return top_k(pairs, ["movie_id"], [desc("billionths"), "neighbor_id"], k)


def _with_upper_bounds(
    entries: DataFrame, lists: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Add upper bounds on the cosine each entry could reach past its posting list's cutoff row.

    A movie past the cutoff has either cosine `tied` and an id above `last_id`, or a cosine of at
    most `weaker`. `expected`, the maximum `tied` over a movie's entries, is the value its k-th best
    cosine is expected to reach.
    """
    cutoffs = cutoffs.selectExpr(
        *_POSTING_LIST_KEYS, "strength AS last_strength", "neighbor_id AS last_id"
    )
    bounds = (
        skew_join(lists, cutoffs, _POSTING_LIST_KEYS)
        .groupBy(*cutoffs.columns)
        .agg(expr("max(if(strength < last_strength, strength, NULL)) AS next_strength"))
    )
    bounded_entries = skew_join(entries, bounds, _POSTING_LIST_KEYS, "left").select(
        *entries.columns,
        "last_id",
        round9(expr("weight * last_strength")).alias("tied"),
        round9(expr("weight * next_strength")).alias("weaker"),
    )
    expected_cosines = bounded_entries.groupBy("movie_id").agg(
        F.max("tied").alias("expected")
    )
    return materialize(skew_join(bounded_entries, expected_cosines, "movie_id"))


def _filter_unresolved_entries(
    bounded_entries: DataFrame, kth_neighbors: DataFrame
) -> DataFrame:
    """Return the entries for which a pruned candidate could displace the k-th neighbor.

    The `floor` column is the minimum strength such a candidate would need.
    """
    below_expected = "expected IS NOT NULL AND (cosine IS NULL OR cosine < expected)"
    may_win_tiebreak = "weaker >= cosine OR (tied = cosine AND last_id < neighbor_id)"
    return (
        skew_join(bounded_entries, kth_neighbors, "movie_id", "left")
        .filter(f"({below_expected}) OR ({may_win_tiebreak})")
        .selectExpr(
            *USER_MOVIE_KEYS,
            "sign",
            "weight",
            "nvl(try_divide(cosine - 2e-9, weight), -2) AS floor",
        )
    )
