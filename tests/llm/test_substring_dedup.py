"""Test suffix arrays and substring deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import queries
from reelmine.llm.substring_dedup import repeats
from reelmine.llm.substring_dedup.repeats import remove_repeats
from reelmine.llm.substring_dedup.suffix_array import permuted_lcp_array, suffix_array
from tests.llm import brute_force
from tests.llm.support import create_corpus, generate_text, read_sample_rows, sha256
from tests.support import assert_same_rows

repetitive_chunks = st.lists(
    st.sampled_from([b"a", b"ab", b"ba", b"\0", b"\xff", b"abaab"]), max_size=80
)


@settings(max_examples=300, deadline=None)
@given(
    st.binary(min_size=1, max_size=200)
    | repetitive_chunks.map(lambda parts: b"a" + b"".join(parts))
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == [0, *expected_lcp]


def test_suffix_array_recursion_handles_alphabet_larger_than_radix():
    half = random.Random(0).randbytes(300_000)
    data = np.frombuffer(half + half, np.uint8)
    order = suffix_array(data)
    rank = np.full(len(data) + 1, -1)
    rank[order] = np.arange(len(data))
    # Suffixes are sorted iff (first byte, rank of the remaining suffix) is strictly increasing.
    assert (np.diff((data[order].astype(np.int64) << 32) + rank[order + 1]) > 0).all()
    assert (rank[:-1] >= 0).all()


def test_deduplicates_edge_case_texts(spark):
    passage = generate_text(1, 40)
    docs = [
        (5, passage),
        (-3, f"Später: {passage} zuerst"),
        (6, None),
        (7, ""),
        (8, passage[:99]),
        (9, passage[:100]),
        (10, "a" * 101),
        (11, "é" * 30_000),
        (12, generate_text(2, 30_000) + generate_text(2, 50)),
        (13, generate_text(3, 30)[:60]),
        (14, generate_text(3, 30)[60:130]),
        (15, generate_text(3, 30)[:130]),
        (2**62, passage[:100] + passage[120:220]),
    ]
    assert_same_rows(
        remove_repeats(create_corpus(spark, docs)),
        brute_force.remove_duplicate_substrings(docs, 100),
    )


@pytest.mark.parametrize("window", [1, 7, 16])
def test_removes_dense_duplicates_across_many_small_shards(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1500)
    rng = random.Random(window)
    docs = [(i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(60)]
    result = remove_repeats(create_corpus(spark, docs), window)
    assert_same_rows(result, brute_force.remove_duplicate_substrings(docs, window))


def test_phrase_in_every_document_does_not_skew_shards(spark, monkeypatch, at_scale):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    assign_shards = repeats._deal_to_shards
    shard_sizes = []

    def record_shard_sizes(*args):
        sharded_df = assign_shards(*args)
        sizes_df = (
            sharded_df.selectExpr("shard", "length(bytes) AS size")
            .groupBy("shard")
            .sum("size")
        )
        shard_sizes.extend(size for _, size in sizes_df.collect())
        return sharded_df

    monkeypatch.setattr(repeats, "_deal_to_shards", record_shard_sizes)
    docs = [
        (
            i,
            f"{generate_text(i, 12)} {generate_text(0, 25)} {generate_text(i + 1000, 12)}",
        )
        for i in range(1, 900)
    ]
    assert_same_rows(
        remove_repeats(create_corpus(spark, docs)),
        brute_force.remove_duplicate_substrings(docs, 100),
    )
    assert max(shard_sizes) < 3 * repeats.SHARD_BYTES


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(4, 30)
    docs = [(1, text), (1, text), (2, "a"), (2, "b"), (None, text)]
    expected = brute_force.remove_duplicate_substrings([(1, text), (2, "b")], 100)
    assert_same_rows(remove_repeats(create_corpus(spark, docs)), expected)
    assert remove_repeats(create_corpus(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    results = brute_force.remove_duplicate_substrings(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 100
    )
    expected = [
        (i, n, n - len(deduped), len(spans), sha256(deduped))
        for i, n, spans, deduped in results
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_substrings(spark, str(data_dir)), expected)
