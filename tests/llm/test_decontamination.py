"""Tests that compare winnowing-based benchmark matching with a brute-force n-gram search."""

import random

import pytest
from pyspark.sql.functions import split

from reelmine.llm import queries
from reelmine.llm.decontamination import measure_contamination, winnow
from tests.llm import brute_force
from tests.llm.support import (
    create_corpus,
    generate_text,
    read_sample_rows,
    sha256,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, stored


def items(spark, rows):
    return with_clashing_columns(stored(spark, rows, "item_id bigint, text string"))


def test_edge_case_documents_and_benchmark_items(spark):
    item_words = words(0, 30)
    benchmark = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (20, " ".join(item_words[10:25])),
        (3, None),
    ]
    benchmark += [
        (4, "?!"),
        (5, "Été_2024"),
        (6, generate_text(6, 9)),
        (None, generate_text(7, 13)),
    ]
    docs = [
        (1, ", ".join(item_words[:13]).upper()),
        (2, " ".join(item_words[:12])),
        (3, " ".join(words(3, 247) + item_words[12:25])),
        (4, " ".join(words(3, 248) + item_words[12:25])),
        (5, None),
        (6, ""),
        (7, "ÉTé 2024, été 2024"),
        (8, f"{generate_text(8, 100_000)} {generate_text(6, 9)}"),
        (9, generate_text(6, 8)),
        (10, generate_text(7, 13)),
    ]
    expected = brute_force.detect_contamination(docs, benchmark)
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    duplicate_or_null_id_docs = [docs[0], (None, docs[0][1])]
    result = measure_contamination(
        create_corpus(spark, docs + duplicate_or_null_id_docs), items(spark, benchmark)
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("window", [13, 5])
def test_finds_all_matching_windows_in_repetitive_text(spark, at_scale, window):
    rng = random.Random(window)

    def generate_rows(n, min_words, max_words):
        return [
            (i, " ".join(rng.choices("ab", k=rng.randint(min_words, max_words))))
            for i in range(n)
        ]

    docs = [*generate_rows(80, 0, 90), (80, "a " * 40)]
    benchmark = [*generate_rows(25, 4, 30), (25, "a " * 14)]
    result = measure_contamination(
        create_corpus(spark, docs), items(spark, benchmark), window
    )
    assert_same_rows(result, brute_force.detect_contamination(docs, benchmark, window))


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    (runs,) = (
        create_corpus(spark, [(1, generate_text(1, 2000))])
        .select(winnow(split("text", " "), 13))
        .first()
    )
    assert [i for run in runs for i in range(run["first"], run["last"] + 1)] == list(
        range(1988)
    )
    assert len(runs) < 2000 / 4


def test_empty_corpus_or_benchmark(spark):
    docs = create_corpus(spark, [(1, "some words")])
    benchmark = items(spark, [(1, "some words")])
    assert_same_rows(
        measure_contamination(docs, items(spark, [])), [(1, 2, [], [], False)]
    )
    assert measure_contamination(create_corpus(spark, []), benchmark).count() == 0


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference_rows = brute_force.detect_contamination(
        read_sample_rows(data_dir, "documents", "doc_id", "text"),
        read_sample_rows(data_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, str(data_dir)), expected)
