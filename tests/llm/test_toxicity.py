"""Test the label model on synthetic labeling functions and the classifier on held-out labels.

The insults in these texts are synthetic test data.
"""

import random
import zlib

import numpy as np
import pytest

from reelmine.llm import queries
from reelmine.llm.toxicity.classifier import ToxicityModel
from reelmine.llm.toxicity.label_model import LabelModel
from tests.llm.support import create_corpus, generate_text, read_sample_rows, words
from tests.support import assert_same_rows, collect_rows, stored


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.2, 0.1, 0.5], [0.7, 0.5, 0.4, 0.25, 0.5, 0.1]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(np.int8)
    indicates_toxic = np.arange(7) != 5
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), indicates_toxic
    )
    accuracies = [
        np.mean(true_labels[votes[:, v] == 1] == indicates_toxic[v]) for v in range(7)
    ]
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert [{v, parent} for v, parent in enumerate(model.parents) if parent >= 0] == [
        {4, 6}
    ]
    majority_vote = votes @ np.where(indicates_toxic, 1, -1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.05
    )


def generate_toxic_corpus(insults):
    rng, vocabulary = random.Random(0), words(0, 300)
    return [
        (
            i,
            " ".join(
                rng.choices(vocabulary, k=50) + rng.sample(insults, 3 * (i % 5 == 0))
            ),
        )
        for i in range(500)
    ]


def predict_toxicity(spark, model, texts):
    predictions = (
        model.judge(create_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    return [row.predicted for row in predictions]


def test_weak_supervision_generalizes_beyond_labeling_function_keywords(spark):
    docs = generate_toxic_corpus(["idiot", "stupid", "scum", "bastard", "gronk"])
    model = ToxicityModel.fit(create_corpus(spark, docs))
    texts = [
        "Gronk, GRONK! «gronk»",
        f"{generate_text(1, 200_000)} {'stupid scum ' * 50}",
        docs[1][1],
        "",
        None,
    ]
    assert predict_toxicity(spark, model, texts) == [1, 1, 0, 0, 0]


def test_learns_non_english_stems_from_labels(spark):
    docs = generate_toxic_corpus([f"blörk{suffix}" for suffix in words(1, 200)])
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (None, 1),
        (201, None),
        (0, 0),
        (9999, 1),
    ]
    docs_df = create_corpus(spark, [*docs, docs[0], (None, "no id"), (1, None)])
    model = ToxicityModel.fit(
        docs_df, stored(spark, labels, "doc_id bigint, toxic int"), max_examples=150
    )
    assert predict_toxicity(
        spark, model, ["blörkisch blörkheit blörken", docs[1][1]]
    ) == [1, 0]
    assert model.judge(docs_df).count() == 503
    non_toxic_df = model.drop_toxic(docs_df)
    assert (non_toxic_df.count(), non_toxic_df.columns) == (402, docs_df.columns)


def test_handles_empty_corpus(spark):
    model = ToxicityModel.fit(create_corpus(spark, []))
    assert predict_toxicity(spark, model, []) == []
    assert predict_toxicity(spark, model, ["anything"]) == [0]


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, str(data_dir), "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    expected = collect_rows(queries.toxicity_scores(spark, str(data_dir)))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)
