"""Exact sums and Pearson correlations over the common raters of movie pairs.

Pairing each user's movies is quadratic in the history length, and nearly all pairs from a very
long history have no second rater. So for each movie rated by busy users, the most active of them
(its "witness") is excluded from pair generation. A pair with two or more common raters is still
generated through another rater. Only the less active of its two witnesses can have rated both
movies, so a single lookup restores the excluded rating.

The most active user therefore generates no pairs, the second only among movies that both rated,
and so on, while the sums stay exact and include every rating.

Pairs are keyed by their first movie. Pairs from short histories aren't shuffled individually: each
movie is shuffled with the rest of the history (its "tail") as two arrays, and one task generates
and aggregates all its pairs. Movies with the same witness are colocated so that the lookup needs no
pair shuffle either, unless they would overload the task. Pairs keyed by a hot movie (`is_hit`)
repeat often and are aggregated map-side.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from reelmine.functions.numbers import round9
from reelmine.plans.lineage import materialize, materialize_with_metrics
from reelmine.plans.pairs import pairs_by_key
from reelmine.plans.skew import (
    MAX_HOT_KEYS,
    fits_broadcast,
    lookup,
    skew_join,
    estimate_num_tasks,
)
from reelmine.plans.tasks import run_concurrently
from reelmine.schemas import MOVIE_NEIGHBOR_KEYS, USER_MOVIE_KEYS

# Movies are similar if their correlation is strictly above this threshold.
MIN_SIMILARITY = 0.85
# Users with more ratings than this are "busy". For shorter histories, pairing is cheaper than lookups.
BUSY_USER = 64
# Movies with more raters than this are hot keys, with too many pairs for one task.
HIT_MOVIE = 2000
# A witness's movies are colocated in one task if they can generate at most this many pairs.
WITNESS_PAIRS = 5_000_000
# A variance below this fraction of the mean square is floating-point error from constant ratings.
_EPSILON = 1e-12
_SUM_TERMS = {"sx": "x", "sy": "y", "sxx": "x * x", "syy": "y * y", "sxy": "x * y"}
_SUM_TERMS["n_opposed"] = "int(x * y < 0)"
_SUM_COLUMNS = ["n_common", *_SUM_TERMS]
# A pair's first movie is the one with no witness or the less active one; hot movies sort later.
_SORT_COLUMNS = ["witness_n", "witness_id", "is_hit", "movie_id"]
_MOVIE_GROUP_KEYS = ["movie_id", "home", "witness_id", "witness_rating"]
_HAS_WITNESS = "witness_id IS NOT NULL AND home IS NOT NULL"


def get_co_ratings(
    pairs: DataFrame, ratings: DataFrame, rater_counts: DataFrame
) -> DataFrame:
    """Return (movie_id, neighbor_id, user_id, rating, neighbor_rating) for each pair's common raters.

    Each pair scans the raters of its less rated movie and looks them up in the other movie's
    ratings. `rater_counts` is a materialized (movie_id, count) table used to pick the smaller side.
    """
    movie_counts = rater_counts.toDF("movie_id", "ours")
    neighbor_counts = rater_counts.toDF("neighbor_id", "theirs")
    oriented_pairs = lookup(
        pairs, "inner", movie_id=movie_counts, neighbor_id=neighbor_counts
    ).selectExpr(
        "movie_id",
        "neighbor_id",
        "if(ours <= theirs, movie_id, neighbor_id) AS walked",
        "if(ours <= theirs, neighbor_id, movie_id) AS probed",
        "least(ours, theirs) AS n_walked",
    )
    entries = ratings.select(*USER_MOVIE_KEYS, "rating")
    return (
        skew_join(
            oriented_pairs,
            entries.toDF("user_id", "walked", "x"),
            "walked",
            matches="n_walked",
        )
        .join(entries.toDF("user_id", "probed", "y"), ["user_id", "probed"])
        .selectExpr(
            "movie_id",
            "neighbor_id",
            "user_id",
            "if(walked = movie_id, x, y) AS rating",
            "if(walked = movie_id, y, x) AS neighbor_rating",
        )
    )


def compute_co_rating_sums(
    ratings: DataFrame,
    min_common: int = 2,
    users: DataFrame | None = None,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Return (movie_id, neighbor_id, n_common, sx, sy, sxx, syy, sxy) once per unordered pair.

    `ratings` must be materialized, with one row per (user, movie). x is a common rater's rating of
    the movie and y of the neighbor. Pass `users` (user_id, user_n) to avoid recounting ratings per
    user. If `focus` (movie_id) is given, only pairs with at least one of those movies are generated.
    """
    if min_common < 2:
        raise ValueError(f"min_common must be at least 2, not {min_common}")
    sums = aggregate_co_rated_pairs(ratings, min_common, users, focus).sums
    return sums.filter(f"n_common >= {min_common}").drop("n_opposed")


class CoRatedPairs(NamedTuple):
    """The `sums` of the generated pairs and the materialized ratings of busy users."""

    sums: DataFrame
    busy_ratings: DataFrame


def aggregate_co_rated_pairs(
    ratings: DataFrame,
    min_raters: int,
    users: DataFrame | None = None,
    focus: DataFrame | None = None,
    unit_length: bool = False,
) -> CoRatedPairs:
    """Aggregate co-rating sums for movies with at least `min_raters` raters.

    The sums have the columns of `compute_co_rating_sums` plus `n_opposed`, the number of negative
    products. Pairs with a single common rater are included, but may be missing if that rater is
    busy. If `unit_length` is set, each movie's rating vector is L2-normalized first.
    """
    if users is None:
        users = ratings.groupBy("user_id").agg(count("*").alias("user_n"))
    busy_users = materialize(
        users.select("user_id", "user_n").filter(f"user_n > {BUSY_USER}")
    )
    busy_ratings = materialize(skew_join(ratings, busy_users, "user_id"))
    movie_attributes = _movie_traits(ratings, busy_ratings, min_raters, focus)
    movies, metrics = materialize_with_metrics(
        movie_attributes if unit_length else movie_attributes.drop("length"),
        n_hits=count_if("is_hit"),
        n_homeless=expr("count_if(home IS NULL AND NOT is_hit)"),
    )
    (histories, n_pairs), busy_entries = run_concurrently(
        ratings.sparkSession,
        lambda: _build_light_user_histories(
            _join_movie_attributes(ratings, movies, metrics["n_hits"]), busy_users
        ),
        lambda: materialize(_join_movie_attributes(busy_ratings, movies)),
    )
    witness_ratings = busy_entries.select(*USER_MOVIE_KEYS, "rating")
    focus_col = None if focus is None else "in_focus"
    busy_pairs = pairs_by_key(
        busy_entries.filter("user_id != witness_id"),
        "user_id",
        _SORT_COLUMNS,
        focus_col,
    ).selectExpr(
        *(f"a.{name}" for name in _MOVIE_GROUP_KEYS),
        "a.rating",
        "b.movie_id",
        "b.rating",
    )
    busy_pairs = busy_pairs.toDF(*_MOVIE_GROUP_KEYS, "x", "neighbor_id", "y")
    n_tasks = estimate_num_tasks(ratings.sparkSession, n_pairs)
    no_witness_tails = _build_history_tails(
        histories, "NOT is_hit AND witness_id IS NULL"
    ).repartition(n_tasks, "home")
    witness_tails = _build_history_tails(histories, _HAS_WITNESS).union(
        busy_pairs.filter(_HAS_WITNESS).selectExpr(
            *_MOVIE_GROUP_KEYS, "x", "array(neighbor_id)", "array(y)"
        )
    )
    hot_movie_pairs = _explode_tails(_build_history_tails(histories, "is_hit"))
    partial_sums = _aggregate_pair_sums(
        hot_movie_pairs.union(busy_pairs.filter("home IS NULL"))
    )
    if metrics["n_homeless"]:
        overflow_tails = _build_history_tails(histories, "home IS NULL AND NOT is_hit")
        partial_sums = partial_sums.union(
            _aggregate_pair_sums(
                _explode_tails(overflow_tails.repartition(n_tasks, "movie_id"))
            )
        )
    sums = (
        _aggregate_pair_sums(_explode_tails(no_witness_tails))
        .select(*MOVIE_NEIGHBOR_KEYS, *_SUM_COLUMNS)
        .union(_sum_with_colocated_witnesses(witness_tails, witness_ratings, n_tasks))
        .union(_merge_sums_with_witnesses(partial_sums, witness_ratings))
    )
    return CoRatedPairs(sums, witness_ratings)


def _movie_traits(
    ratings: DataFrame,
    busy_ratings: DataFrame,
    min_raters: int,
    focus: DataFrame | None,
) -> DataFrame:
    """Compute each movie's witness (count, id, rating), `is_hit`, `home`, `length` and `in_focus`.

    `home` is a partition key. For movies without a witness it is the MinHash of the raters, which
    movies with similar audiences tend to share, so their tails are shuffled together and compress
    well. For movies with a witness it is 0, meaning they are partitioned by witness. It is null for
    hot movies and for movies whose witness has too many pairs for one task.
    """
    witnesses = (
        busy_ratings.groupBy("movie_id")
        .agg(
            expr("max(struct(user_n, user_id, rating)) AS busiest"),
            expr("sum(user_n) AS n"),
        )
        .selectExpr("movie_id", "busiest.*", "n - busiest.user_n")
        .toDF("movie_id", "witness_n", "witness_id", "witness_rating", "busy_pairs")
    )
    movie_stats = materialize(
        ratings.groupBy("movie_id")
        .agg(
            count("*").alias("n_raters"),
            F.min(F.hash("user_id")).alias("least_hash"),
            expr("sqrt(sum(rating * rating)) AS length"),
        )
        .filter(f"n_raters >= {min_raters}")
        .join(witnesses, "movie_id", "left")
        .withColumn("is_hit", col("n_raters") > HIT_MOVIE)
    )
    overloaded_witnesses = (
        movie_stats.filter("witness_id IS NOT NULL AND NOT is_hit")
        .groupBy("witness_id")
        .agg(
            expr(
                f"max(witness_n) + sum(n_raters * {BUSY_USER} + busy_pairs) AS most_pairs"
            )
        )
        .filter(f"most_pairs > {WITNESS_PAIRS}")
    )
    movies = skew_join(
        movie_stats, overloaded_witnesses, "witness_id", "left"
    ).selectExpr(
        "movie_id",
        "nvl(witness_n, 0) AS witness_n",
        "witness_id",
        "witness_rating",
        "is_hit",
        "if(NOT is_hit AND most_pairs IS NULL, nvl2(witness_id, 0, least_hash), NULL) AS home",
        "length",
    )
    if focus is None:
        return movies
    focus_flags = focus.selectExpr("movie_id", "true AS in_focus").distinct()
    return movies.join(focus_flags, "movie_id", "left").fillna(False, "in_focus")


def _join_movie_attributes(
    ratings: DataFrame, movies: DataFrame, n_hits: int = 0
) -> DataFrame:
    """Join ratings to movie attributes, normalizing them by `length` if that column is present.

    Hot movies are few but account for many ratings. If `n_hits` is given, they can be broadcast to
    avoid shuffling those ratings.
    """
    ratings = ratings.select(*USER_MOVIE_KEYS, "rating").filter("user_id IS NOT NULL")
    if 0 < n_hits <= MAX_HOT_KEYS and not fits_broadcast(movies):
        hot_movies = broadcast(movies.filter("is_hit"))
        non_hot_entries = ratings.join(hot_movies, "movie_id", "left_anti").join(
            movies, "movie_id"
        )
        entries = ratings.join(hot_movies, "movie_id").unionByName(non_hot_entries)
    else:
        entries = skew_join(ratings, movies, "movie_id")
    if "length" not in movies.columns:
        return entries
    normalized_cols = {
        name: expr(f"nvl(try_divide({name}, length), 0)")
        for name in ("rating", "witness_rating")
    }
    return entries.withColumns(normalized_cols).drop("length")


def _build_light_user_histories(
    entries: DataFrame, busy_users: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize a sorted `entries` array per non-busy user; also return the total pair count."""
    entry_struct = struct(
        *_SORT_COLUMNS, *entries.drop("user_id", *_SORT_COLUMNS).columns
    )
    histories, metrics = materialize_with_metrics(
        entries.filter("NOT user_id <=> witness_id")
        .join(busy_users, "user_id", "left_anti")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry_struct)).alias("entries"))
        .filter("size(entries) > 1")
        .select("entries"),
        n_pairs=expr("sum(size(entries) * (size(entries) - 1) div 2)"),
    )
    return histories, metrics["n_pairs"] or 0


def _build_history_tails(histories: DataFrame, condition: str) -> DataFrame:
    """Return each rating `x` matching `condition` with the `ids` and ratings `ys` that follow it."""
    entries = histories.selectExpr(
        "entries", "posexplode(slice(entries, 1, size(entries) - 1)) AS (at, entry)"
    ).select("entries", "at", "entry.*")
    tail_expr = "slice(entries, at + 2, size(entries))"
    if "in_focus" in entries.columns:
        tail_expr = (
            f"if(in_focus, {tail_expr}, filter({tail_expr}, other -> other.in_focus))"
        )
    return entries.filter(condition).selectExpr(
        *_MOVIE_GROUP_KEYS,
        "rating AS x",
        f"{tail_expr}.movie_id AS ids",
        f"{tail_expr}.rating AS ys",
    )


def _explode_tails(tails: DataFrame) -> DataFrame:
    exploded = tails.selectExpr("*", "posexplode(ids) AS (at, neighbor_id)")
    return exploded.selectExpr(*_MOVIE_GROUP_KEYS, "x", "neighbor_id", "ys[at] AS y")


def _aggregate_pair_sums(pairs: DataFrame) -> DataFrame:
    sums = (expr(f"sum({term}) AS {name}") for name, term in _SUM_TERMS.items())
    return pairs.groupBy(*_MOVIE_GROUP_KEYS, "neighbor_id").agg(
        count("*").alias("n_common"), *sums
    )


def _sum_with_colocated_witnesses(
    tails: DataFrame, busy_ratings: DataFrame, n_tasks: int
) -> DataFrame:
    """Compute complete pair sums by colocating each witness's movies with that witness's ratings.

    The ratings are unioned in as tails with a null `movie_id`, and a window copies them to the pairs.
    """
    witness_ratings = busy_ratings.selectExpr(
        "user_id AS witness_id", "array(movie_id) AS ids", "array(rating) AS ys"
    )
    combined = tails.drop("home").unionByName(witness_ratings, allowMissingColumns=True)
    colocated = combined.repartition(n_tasks, "witness_id").withColumn("home", lit(0))
    lookup_window = Window.partitionBy("neighbor_id", "witness_id")
    return (
        _aggregate_pair_sums(_explode_tails(colocated))
        .withColumn(
            "y", expr("max(if(movie_id IS NULL, sy, NULL))").over(lookup_window)
        )
        .filter("movie_id IS NOT NULL")
        .withColumnRenamed("witness_rating", "x")
        .transform(_add_witness_ratings)
    )


def _add_witness_ratings(sums: DataFrame) -> DataFrame:
    """Add the witness's ratings of the movie (`x`) and neighbor (`y`) to the sums if `y` exists."""
    return sums.selectExpr(
        *MOVIE_NEIGHBOR_KEYS,
        "n_common + if(y IS NULL, 0, 1) AS n_common",
        *(
            f"{name} + if(y IS NULL, 0, {term}) AS {name}"
            for name, term in _SUM_TERMS.items()
        ),
    )


def _merge_sums_with_witnesses(
    partial_sums: DataFrame, busy_ratings: DataFrame
) -> DataFrame:
    """Merge each pair's partial sums and join its witness's ratings, using one shuffle for both.

    Most of these pairs have one rater so far. Their products are nulled before the shuffle and
    recomputed afterwards to reduce its size.
    """
    join_keys = ["witness_id", "neighbor_id"]
    witness_ratings = busy_ratings.select(*USER_MOVIE_KEYS, "rating").toDF(
        *join_keys, "y"
    )
    products = {"sxx": "sx * sx", "syy": "sy * sy", "sxy": "sx * sy"}
    return (
        partial_sums.withColumns(
            {name: expr(f"if(n_common > 1, {name}, NULL)") for name in products}
        )
        .repartition(*join_keys)
        .withColumns(
            {name: expr(f"nvl({name}, {term})") for name, term in products.items()}
        )
        .groupBy(*join_keys, "movie_id", col("witness_rating").alias("x"))
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .join(witness_ratings, join_keys, "left")
        .transform(_add_witness_ratings)
    )


def pearson_similarity(sums: DataFrame) -> DataFrame:
    """Compute Pearson correlations from the output of `compute_co_rating_sums`.

    Returns (movie_id, neighbor_id, n_common, sim) with the smaller id first. The correlation is
    rounded to nine decimals, and is 0 if either movie's ratings are all equal.
    """
    has_variance = expr(
        f"var_x > {_EPSILON} * n_common * sxx AND var_y > {_EPSILON} * n_common * syy"
    )
    # Two points are always collinear. Using the sign keeps these frequent ties free of rounding noise.
    pearson_expr = "if(n_common = 2, sign(covar), covar / sqrt(var_x * var_y))"
    correlation = expr(f"greatest(-1, least(1, nanvl({pearson_expr}, 0)))")
    return sums.selectExpr(
        "*",
        "n_common * sxx - sx * sx AS var_x",
        "n_common * syy - sy * sy AS var_y",
        "n_common * sxy - sx * sy AS covar",
    ).select(
        least("movie_id", "neighbor_id").alias("movie_id"),
        greatest("movie_id", "neighbor_id").alias("neighbor_id"),
        "n_common",
        when(has_variance, round9(correlation)).otherwise(0.0).alias("sim"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (movie_id, neighbor_id) row in both directions, evaluating the input only once."""
    value_cols = [name for name in pairs.columns if name not in MOVIE_NEIGHBOR_KEYS]
    stack_expr = "stack(2, movie_id, neighbor_id, neighbor_id, movie_id) AS (movie_id, neighbor_id)"
    return pairs.selectExpr(stack_expr, *value_cols)


def find_similar_pairs(
    ratings: DataFrame,
    min_sim: float = MIN_SIMILARITY,
    min_common: int = 2,
    users: DataFrame | None = None,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Return (movie_id, neighbor_id, sim) for correlations above `min_sim`, smaller id first."""
    if min_sim < 0:
        raise ValueError(f"min_sim must not be negative, but is {min_sim}")
    similarity = pearson_similarity(
        compute_co_rating_sums(ratings, min_common, users, focus)
    )
    return similarity.filter(col("sim") > min_sim).drop("n_common")
