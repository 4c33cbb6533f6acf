import random
from itertools import combinations

import numpy as np
import pytest

from reelmine.operators.ratings import Holdout, average_ratings, filter_invalid_ratings
from reelmine.operators.recommend import cosine, minhash, similarity
from reelmine.operators.recommend.minhash import approx_similar_movies
from reelmine.operators.recommend.similarity import (
    compute_co_rating_sums,
    pearson_similarity,
)
from tests.support import (
    PAIRS,
    RATINGS,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    stored,
    watching,
)

EXAMPLE_RATINGS = {
    1: {10: 5, 20: 4, 30: 1, 40: 5},
    2: {10: 3, 20: 2, 30: 4, 40: 4},
    3: {10: 1, 20: 1, 30: 5, 40: 1},
    4: {10: 4, 20: 5, 30: 2, 40: 3, 50: 5},
    5: {10: 1},
}
HELD_OUT_PAIRS = [(4, 10), (4, 50), (5, 10)]


def flatten(by_user):
    return [
        (user, *entry) for user, ratings in by_user.items() for entry in ratings.items()
    ]


def random_matrix(seed, values, n_users=25, n_movies=40):
    """Generate a user-by-movie rating matrix with sparse to fully rated rows; NaN means unrated."""
    rng = random.Random(seed)
    densities = [[1 / (1 + user / 2)] * n_movies for user in range(n_users)]
    return np.array(
        [
            [rng.choice(values) if rng.random() < p else np.nan for p in row]
            for row in densities
        ]
    )


def create_ratings(spark, matrix):
    rows = [
        (int(u), int(m), matrix[u, m]) for u, m in zip(*np.nonzero(~np.isnan(matrix)))
    ]
    return stored(spark, rows, RATINGS)


@pytest.fixture(scope="module")
def holdout(spark):
    ratings = stored(spark, flatten(EXAMPLE_RATINGS), RATINGS)
    return Holdout.split(ratings, stored(spark, HELD_OUT_PAIRS * 2, PAIRS))


def test_cleaning_averages_valid_ratings_and_reports_invalid_rows(spark):
    invalid_rows = [
        (None, 1, 3.0),
        (1, -1, 3.0),
        (1, 1, None),
        (1, 1, np.nan),
        (1, 1, -np.inf),
    ]
    ratings = stored(
        spark, [(1, 1, 0.0), (1, 1, 0.0), (1, 1, 9.0), *invalid_rows], RATINGS
    )
    assert_same_rows(average_ratings(ratings), [(1, 1, 3.0)])
    assert_same_rows(filter_invalid_ratings(ratings), invalid_rows)


def test_pearson_similarity_matches_brute_force(spark, either_plan):
    matrix = random_matrix(1, [0, 1, 10 / 3, 10 / 3, 3.3, 5])
    expected = []
    for a, b in combinations(range(matrix.shape[1]), 2):
        x, y = matrix[~np.isnan(matrix[:, a] + matrix[:, b])][:, [a, b]].T
        if len(x) >= 2:
            sim = np.corrcoef(x, y)[0, 1].round(9) if np.ptp(x) and np.ptp(y) else 0.0
            expected.append((a, b, len(x), float(sim)))
    assert_same_rows(
        pearson_similarity(compute_co_rating_sums(create_ratings(spark, matrix))),
        expected,
    )


def test_heavy_user_is_counted_without_pair_explosion(spark):
    # Self-joining this user's ratings would produce five billion pairs.
    rows = [(0, movie, 1.0 + movie % 5) for movie in range(100_000)] + [
        (1, 7, 1.0),
        (1, 8, 2.0),
    ]
    correlations = pearson_similarity(
        compute_co_rating_sums(stored(spark, rows, RATINGS))
    )
    assert_same_rows(correlations, [(7, 8, 2, 1.0)])


def test_focus_filter_limits_pair_generation_to_selected_movies(spark, either_plan):
    ratings = create_ratings(spark, random_matrix(3, [1, 2, 3, 4, 5]))
    all_pairs = pearson_similarity(compute_co_rating_sums(ratings))
    focus = stored(spark, [(7,), (7,), (30,)], "movie_id bigint")
    with watching(similarity, "pairs_by_key") as pair_dfs:
        result = pearson_similarity(compute_co_rating_sums(ratings, focus=focus))
    assert "EqualTo(in_focus,true)" in get_executed_plan(pair_dfs[0])
    expected = collect_rows(
        all_pairs.filter("movie_id IN (7, 30) OR neighbor_id IN (7, 30)")
    )
    assert len(expected) > 10
    assert_same_rows(result, expected)


def test_cosine_search_scales_linearly_with_heavy_user_rounding_ties(spark):
    # Every cosine is 0.5, computed from entries that differ only by floating-point error.
    n = 20_000
    rows = [
        (user, movie, 0.5 + movie % 10 / 2)
        for movie in range(n)
        for user in (0, movie + 1)
    ]
    with watching(cosine, "_within_reach") as candidate_dfs:
        neighbors = cosine.find_cosine_neighbors(stored(spark, rows, RATINGS), k=3)
    assert candidate_dfs[0].count() < 100
    expected = [
        (movie, rank, other, 0.5, 1)
        for movie in range(n)
        for rank, other in enumerate(
            [other for other in range(4) if other != movie][:3], 1
        )
    ]
    assert_same_rows(neighbors, expected)


def test_heavy_user_with_moderate_weights_does_not_skew_minhash_buckets(spark):
    rows = [(0, movie, 5.0) for movie in range(20_000)]
    rows += [(1 + user, user // 4, 2.0) for user in range(80_000)]
    with watching(minhash, "pairs_by_key") as pair_dfs:
        assert approx_similar_movies(
            stored(spark, rows, RATINGS), 0.7, min_raters=5
        ).isEmpty()
    assert sum(pairs.count() for pairs in pair_dfs) < len(rows)


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4, 5], [-4, -1, 0, 0, 3, 3]], ids=["plain", "signed"]
)
def test_cosine_neighbors_match_brute_force(spark, values):
    matrix = random_matrix(2, values, n_users=8, n_movies=70)
    vectors = np.nan_to_num(matrix)
    rated = (~np.isnan(matrix)).astype(int)
    normed = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    cosines = (normed.T @ normed).round(9)
    n_common = rated.T @ rated
    expected = []
    for movie, row in enumerate(cosines.tolist()):
        others = [
            other
            for other in range(len(row))
            if other != movie and n_common[movie, other]
        ]
        for rank, other in enumerate(
            sorted(others, key=lambda other: -row[other])[:3], 1
        ):
            expected.append(
                (movie, rank, other, row[other], int(n_common[movie, other]))
            )
    assert_same_rows(
        cosine.find_cosine_neighbors(create_ratings(spark, matrix), k=3), expected
    )


def test_compute_pair_cosines(spark):
    ratings = stored(
        spark, flatten({1: {1: 3, 2: 1, 3: 0}, 2: {1: 4}, 3: {4: 2}}), RATINGS
    )
    pairs = stored(
        spark, [(1, 2), (1, 3), (1, 4), (1, 5)], "movie_id long, neighbor_id long"
    )
    cosines = cosine.compute_pair_cosines(
        pairs, ratings, cosine.compute_movie_norms(ratings)
    )
    assert_same_rows(cosines, [(1, 2, 0.6), (1, 3, 0.0), (1, 4, 0.0), (1, 5, 0.0)])


def test_minhash_finds_pairs_dominated_by_one_common_rater(spark):
    ratings = stored(spark, flatten({1: {1: 5, 2: 5}, 2: {1: 1}, 3: {2: 1}}), RATINGS)
    assert_same_rows(
        approx_similar_movies(ratings, 0.7, min_raters=2), [(1, 2, 25 / 26)]
    )
