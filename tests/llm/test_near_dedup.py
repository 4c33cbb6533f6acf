"""Tests for MinHash signatures, connected components and near-duplicate grouping."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelmine.llm import queries
from reelmine.llm.near_dedup import tiles
from reelmine.llm.near_dedup.components import connected_components
from reelmine.llm.near_dedup.groups import near_duplicates
from reelmine.llm.near_dedup.minhash import MinHash
from tests.llm import brute_force
from tests.llm.support import create_corpus, generate_text, read_sample_rows, words
from tests.support import assert_same_rows, stored


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_packed_signatures_estimate_jaccard_similarity(spark, bits):
    minhash = MinHash(n_hashes=2048, bits=bits)
    base_words = words(0, 400)
    texts = [
        " ".join(base_words[offset : offset + 200]) for offset in (0, 20, 100, 200)
    ]
    sketches = minhash.sketch(create_corpus(spark, enumerate(texts))).orderBy("doc_id")
    signatures = np.array([row.signature for row in sketches.collect()])
    assert signatures.shape[1] * 64 == 2048 * bits

    n_differing = minhash.differing_fields_matrix(signatures[:1], signatures)[0]
    first, *_ = shingle_sets = list(map(brute_force.shingles, texts))
    exact_jaccard = [len(first & other) / len(first | other) for other in shingle_sets]
    assert minhash.similarity(n_differing) == pytest.approx(exact_jaccard, abs=0.07)
    n_differing_expr = minhash.differing_fields(lit(signatures[0]), col("signature"))
    assert [
        n for (n,) in sketches.select(n_differing_expr).collect()
    ] == n_differing.tolist()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 520)), (7, 7)]
    expected = [(i, 0) for i in range(1, 100)] + [
        (i, 500) for i in [*range(501, 520), 900]
    ]
    assert_same_rows(
        connected_components(stored(spark, edges, "a bigint, b bigint")), expected
    )


def test_edge_case_documents_and_threshold_boundary(spark):
    base_words = words(1, 104)
    long_doc_words = words(2, 60_000)
    docs = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:79])),
        (3, " ".join(base_words[-78:])),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, "Two words"),
        (-8, " two\x0bWORDS\r\n"),
        (9, "two\u00a0words"),
        (10, "ÉTÉ"),
        (11, "été"),
        (12, "a " * 50),
        (13, "a " * 5),
        (14, "a " * 4),
        (15, " ".join(long_doc_words)),
        (2**62, " ".join(long_doc_words[5000:])),
    ]
    expected = brute_force.find_near_duplicates(docs)
    assert [row[2] for row in expected[:3]] == [1, 1, 3]
    duplicate_or_null_id_docs = [docs[0], (5, None), (None, docs[0][1])]
    assert_same_rows(
        near_duplicates(create_corpus(spark, docs + duplicate_or_null_id_docs)),
        expected,
    )


def test_empty_input(spark):
    assert near_duplicates(create_corpus(spark, [])).count() == 0


def test_tiles_find_edges_missed_by_bucket_representatives(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", 16)
    template = generate_text(0, 154)
    rng = random.Random(0)
    # Only the three shortest documents, which have the highest IDs, meet the similarity threshold.
    docs = [
        (i, f"{template} {generate_text(i, 28 if i < 118 else 24)}")
        for i in range(1, 121)
    ]
    base_words = words(999, 150)
    for doc_id in range(200, 260):
        changed_positions = rng.sample(range(150), 3)
        docs.append(
            (
                doc_id,
                " ".join(
                    str(doc_id) if i in changed_positions else w
                    for i, w in enumerate(base_words)
                ),
            )
        )
    expected = brute_force.find_near_duplicates(docs)
    assert [row[2] for row in expected[116:120]] == [117, 118, 118, 118]
    assert_same_rows(near_duplicates(create_corpus(spark, docs)), expected)


def test_large_groups_and_common_passages_avoid_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", 8)
    assign_to_tiles = tiles._deal_to_tiles
    tiled_row_counts = []

    def spy_assign_to_tiles(*args):
        tiled_row_counts.append(assign_to_tiles(*args).count())
        return assign_to_tiles(*args)

    monkeypatch.setattr(tiles, "_deal_to_tiles", spy_assign_to_tiles)
    docs = [(i, f"{generate_text(0, 100)} {i}") for i in range(500)]
    docs += [
        (i, f"{generate_text(1, 70)} {generate_text(i, 30)}") for i in range(500, 1000)
    ]
    assert_same_rows(
        near_duplicates(create_corpus(spark, docs)),
        brute_force.find_near_duplicates(docs),
    )
    assert sum(tiled_row_counts) < len(docs)


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = brute_force.find_near_duplicates(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, str(data_dir)), expected)
