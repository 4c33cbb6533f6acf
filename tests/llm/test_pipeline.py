"""Tests for the corpus pipeline on synthetic cases. The toxic text and the credential are fake."""

import pytest

import corpus_pipeline
from reelmine.plans.lineage import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import stored

DOCUMENTS = "lang string, doc_id bigint, text string, n_chars bigint"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(i, int(i >= 100)) for i in range(130)]
    stored(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = stored(
        spark, [(1, generate_text(999, 20))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    texts = {i: generate_text(i, 60) for i in range(100)}
    texts |= {
        i: f"{generate_text(i, 60)} stupid idiot, pathetic scum"
        for i in range(100, 140)
    }
    texts |= {
        200: texts[0],
        201: f"{texts[1]} again",
        202: f"{generate_text(202, 60)} {generate_text(999, 20)}",
    }
    texts |= {
        203: f"use password={'x7' * 9} here",
        204: None,
        205: "",
        206: generate_text(206, 50_000),
    }
    rows = [
        (None, i, text, -1)
        for i, text in [*texts.items(), (2, texts[2]), (None, "no id")]
    ]
    docs = input_df = with_clashing_columns(stored(spark, rows, DOCUMENTS))

    remaining_ids = {*texts, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 140), [200, 201, None], [202], []]
    ):
        docs = materialize(stage(spark, docs, folder))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    expected = {i: (texts[i], -1) for i in remaining_ids} | {
        203: ("use [SECRET] here", 17)
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == expected
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(row.doc_id for row in tokenized_rows if row.round_trip) == sorted(
        remaining_ids
    )


def test_empty_input(spark, folder):
    stored(spark, [], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
