"""Test tiled top-k inner product search against a brute-force reference."""

import math
import random

import pytest

from reelmine.llm import queries, vector_search
from reelmine.llm.vector_search import quantize, top_inner_products
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, stored


def brute_force_search(embeddings, query_ids, k):
    vectors = {
        i: [math.floor(256 * x) for x in embedding] for i, embedding in embeddings
    }
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(map(math.prod, zip(vectors[query_id], vectors[i]))) for i in vectors
        }
        top_k = sorted((-score, i) for i, score in scores.items() if i != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return results


def search(spark, embeddings, k):
    embeddings_df = stored(spark, embeddings, "vec_id bigint, embedding array<double>")
    vectors_df = with_clashing_columns(quantize(with_clashing_columns(embeddings_df)))
    return top_inner_products(vectors_df, vectors_df, k)


def test_breaks_ties_across_tiles_and_merge_levels(spark, monkeypatch):
    for name, value in [("BLOCK_VALUES", 40), ("MERGE_FAN_IN", 3), ("TILE_SCORES", 30)]:
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(0)
    embeddings = [(i, rng.choices([-0.3, 0.0, 0.5], k=3)) for i in range(-20, 100)]
    assert_same_rows(
        search(spark, embeddings, 4), brute_force_search(embeddings, range(-20, 100), 4)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, []),
        (3, [0.5]),
        (4, [4e6 + 0.004, 1]),
        (5, [5e6 + 0.004, 3]),
    ]
    ignored_rows = [
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
        valid_rows[0],
    ]
    assert_same_rows(
        search(spark, valid_rows + ignored_rows, 10),
        brute_force_search(valid_rows, range(1, 6), 10),
    )


def test_scores_saturate_on_int64_overflow(spark):
    result = search(spark, [(1, [1e15]), (2, [1e15])], 1)
    assert_same_rows(result, [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)])


@pytest.mark.parametrize("embeddings", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, embeddings):
    assert search(spark, embeddings, 5).count() == 0


def test_sample_embeddings_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    embeddings = read_sample_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_search(
        embeddings, [i for i, _ in embeddings if i % 50 == 0], 5
    )
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark, str(data_dir)), expected)
