"""Test operator shuffle volume, task size and disk usage. All ratings are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from reelmine.kernels.boxes import NO_ID
from reelmine.kernels.metrics import NegativeDot
from reelmine.kernels.search import TopKCandidates
from reelmine.operators.itemsets.baskets import Baskets
from reelmine.operators.recommend import cosine, minhash, similarity
from reelmine.plans import skew
from tests.support import (
    RATINGS,
    assert_same_rows,
    collect_rows,
    sum_shuffle_write_records,
    stages_run,
    stored,
    watching,
)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def create_cohort_ratings(spark, n_cohorts, n_users, n_movies):
    """Create ratings for disjoint cohorts, where each user rates every movie in their cohort."""
    half_stars = np.random.default_rng(0).integers(
        1, 11, (n_cohorts, n_users, n_movies)
    )
    rows = [
        (cohort * n_users + user, cohort * n_movies + movie, n_half_stars / 2)
        for (cohort, user, movie), n_half_stars in np.ndenumerate(half_stars)
    ]
    return stored(spark, rows, RATINGS)


def test_short_history_pairs_are_not_shuffled_individually(spark, no_broadcasts):
    ratings = create_cohort_ratings(spark, 20, 2, 60)
    with stages_run(spark) as stages:
        n_pairs = similarity.compute_co_rating_sums(ratings).count()
    assert n_pairs == 20 * 60 * 59 / 2
    assert 0 < sum_shuffle_write_records(stages) < n_pairs * 0.6


@pytest.mark.parametrize("min_common, focus", [(2, None), (3, range(0, 60, 3))])
def test_co_rating_sums_are_exact_with_skewed_users_and_movies(
    spark, monkeypatch, min_common, focus
):
    monkeypatch.setattr(similarity, "BUSY_USER", 19)
    monkeypatch.setattr(similarity, "HIT_MOVIE", 12)
    rng = np.random.default_rng(0)
    is_rated = rng.random((50, 60)) < np.where(np.arange(60) % 8, 0.12, 0.7)
    is_rated[:3] = (rng.random((3, 60)) < 0.7) & (np.arange(60) < 36)
    matrix = rng.integers(0, 11, is_rated.shape) / 2
    expected = []
    for a, b in combinations(range(60), 2):
        x, y = matrix[is_rated[:, a] & is_rated[:, b]][:, [a, b]].T
        if len(x) >= min_common and (focus is None or a in focus or b in focus):
            sim = np.corrcoef(x, y)[0, 1].round(9) if np.ptp(x) and np.ptp(y) else 0.0
            expected.append((a, b, len(x), float(sim)))
    ratings = stored(
        spark, [(u, m, matrix[u, m]) for u, m in np.argwhere(is_rated)], RATINGS
    )
    movies = focus and stored(spark, zip(focus), "movie_id bigint")
    sums = similarity.compute_co_rating_sums(ratings, min_common, focus=movies)
    assert_same_rows(similarity.pearson_similarity(sums), expected)


def test_short_vector_cosines_do_not_shuffle_a_row_per_common_rater(
    spark, no_broadcasts
):
    ratings = create_cohort_ratings(spark, 1, 30, 100)
    pairs = stored(
        spark, combinations(range(100), 2), "movie_id bigint, neighbor_id bigint"
    )
    with stages_run(spark) as stages:
        cosines = collect_rows(
            cosine.compute_pair_cosines(
                pairs, ratings, cosine.compute_movie_norms(ratings)
            )
        )
    assert len(cosines) == 4950
    assert 0 < sum_shuffle_write_records(stages) < 5 * len(cosines)


def test_cosines_are_exact_for_short_and_long_vectors(spark):
    rng = np.random.default_rng(0)
    is_rated = rng.random((2 * cosine.SHORT_VECTOR_THRESHOLD, 10)) < np.linspace(
        0.1, 0.9, 10
    )
    matrix = is_rated * rng.integers(-2, 11, is_rated.shape) / 2
    unit_vectors = matrix / np.linalg.norm(matrix, axis=0)
    expected = [
        (a, b, float(unit_vectors[:, a] @ unit_vectors[:, b]))
        for a, b in combinations(range(10), 2)
    ]
    ratings = stored(
        spark, [(u, m, matrix[u, m]) for u, m in np.argwhere(is_rated)], RATINGS
    )
    pairs = stored(
        spark, combinations(range(10), 2), "movie_id bigint, neighbor_id bigint"
    )
    assert_same_rows(
        cosine.compute_pair_cosines(
            pairs, ratings, cosine.compute_movie_norms(ratings)
        ),
        expected,
    )


def test_singleton_lsh_buckets_are_shuffled_only_once(spark, no_broadcasts):
    ratings = create_cohort_ratings(spark, 500, 5, 1)
    with stages_run(spark) as stages:
        assert minhash.approx_similar_movies(ratings, 0.7, min_raters=5).count() == 0
    assert (
        sum(
            stage.shuffleWriteRecords() > 500 * minhash.NUM_BANDS / 2
            for stage in stages
        )
        == 1
    )


def test_segment_basket_task_count_scales_with_interactions(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    interactions = create_cohort_ratings(spark, 500, 4, 10).drop("rating")
    genders = [(user, "MF"[user % 2]) for user in range(2000)]
    profiles = stored(spark, genders, "user_id bigint, gender string")
    with stages_run(spark) as stages:
        baskets = Baskets.by_segment(interactions, profiles, ["M", "F"])
    assert [
        stage.numTasks() >= 20 for stage in stages if stage.outputRecords() == 20_000
    ] == [True]
    assert baskets.counts == [1000, 1000]


def test_segment_basket_task_count_scales_when_profiles_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    interactions = create_cohort_ratings(spark, 500, 4, 10).drop("rating")
    genders = [(user, "MF"[user % 2]) for user in range(2000)]
    profiles = stored(spark, genders, "user_id bigint, gender string")
    with stages_run(spark) as stages:
        baskets = Baskets.by_segment(interactions, profiles, ["M", "F"])
    assert [
        stage.numTasks() for stage in stages if stage.outputRecords() == 20_000
    ] == [100]
    assert baskets.counts == [1000, 1000]


def test_query_batch_scans_only_its_own_exclusions(monkeypatch):
    n, original_isin, scan_sizes = 20_000, np.isin, []

    def counting_isin(values, *args, **kwargs):
        scan_sizes.append(len(values))
        return original_isin(values, *args, **kwargs)

    monkeypatch.setattr(np, "isin", counting_isin)
    candidates = TopKCandidates(
        np.ones((n, 1)), 1, NegativeDot(), (np.full(n, np.inf), np.full(n, NO_ID))
    )
    query_indices = np.random.default_rng(0).permutation(n)
    candidates.search(
        np.arange(5), np.arange(5.0)[:, None], (query_indices, query_indices % 5)
    )
    assert candidates.ids[:, 0].tolist() == [4, 4, 4, 4, 3] * (n // 5)
    assert sum(scan_sizes) <= 2 * n


def test_cosine_neighbors_do_not_materialize_all_pairs(spark):
    ratings = create_cohort_ratings(spark, 10, 2, 60)
    with stages_run(spark) as stages:
        assert cosine.find_cosine_neighbors(ratings, k=3).count() == 10 * 60 * 3
    assert sum(stage.outputRecords() for stage in stages) < 10 * 60 * 59 / 2


@pytest.mark.parametrize("lowest", [1, -4], ids=["plain", "signed"])
def test_cosine_neighbors_are_exact_with_skewed_users_and_movies(
    spark, no_broadcasts, monkeypatch, lowest
):
    monkeypatch.setattr(similarity, "BUSY_USER", 12)
    monkeypatch.setattr(similarity, "HIT_MOVIE", 9)
    monkeypatch.setattr(similarity, "WITNESS_PAIRS", 1500)
    rng = np.random.default_rng(0)
    is_rated = rng.random((40, 120)) < np.where(np.arange(120) % 30, 0.04, 0.6)
    is_rated[:4] = rng.random((4, 120)) < [[0.5], [0.3], [0.2], [0.15]]
    matrix = is_rated * rng.integers(lowest, 6, is_rated.shape) / 2
    unit_vectors = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-300)
    cosines = (unit_vectors.T @ unit_vectors).round(9)
    n_common = is_rated.T @ is_rated.astype(int)
    expected = []
    for movie, row in enumerate(cosines.tolist()):
        neighbors = [
            neighbor
            for neighbor in range(120)
            if neighbor != movie and n_common[movie, neighbor]
        ]
        for rank, neighbor in enumerate(
            sorted(neighbors, key=lambda neighbor: -row[neighbor])[:3], 1
        ):
            expected.append(
                (movie, rank, neighbor, row[neighbor], int(n_common[movie, neighbor]))
            )
    ratings = stored(
        spark, [(u, m, matrix[u, m]) for u, m in np.argwhere(is_rated)], RATINGS
    )
    with watching(similarity, "_movie_traits") as captured_traits:
        assert_same_rows(cosine.find_cosine_neighbors(ratings, k=3), expected)
    null_patterns = (
        captured_traits[0]
        .filter("NOT is_hit")
        .selectExpr("isnull(witness_id)", "isnull(home)")
    )
    assert len(set(collect_rows(null_patterns))) == 3


def test_heavy_user_co_ratings_are_counted_without_shuffling_pairs(
    spark, no_broadcasts
):
    heavy_user_ratings = stored(
        spark, [(99, movie, 3.0) for movie in range(1200)], RATINGS
    )
    ratings = create_cohort_ratings(spark, 20, 2, 60).union(heavy_user_ratings)
    with stages_run(spark) as stages:
        counts = collect_rows(
            similarity.compute_co_rating_sums(ratings).groupBy("n_common").count()
        )
    assert counts == [(3, 20 * 60 * 59 / 2)]
    assert sum_shuffle_write_records(stages) < 20 * 60 * 59 / 2 * 0.8
