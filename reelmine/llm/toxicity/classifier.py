"""Train a linear toxicity classifier on the posterior labels of a label model, and apply it.

1. Mine a lexicon from the known labels, if any, and add its subsets to the built-in voters.
2. Apply all voters to every document and fit the label model to their votes.
3. Train a logistic regression on words and stems, using the posteriors as soft labels. This lets
   the classifier generalize to terms that no voter covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    col,
    desc,
    get,
    split,
    transform,
    xxhash64,
)

from reelmine.kernels.arrow import from_entries, to_entries
from reelmine.llm.batches import split_batches
from reelmine.llm.frames import let, select_texts
from reelmine.llm.toxicity.label_model import LabelModel, logistic
from reelmine.llm.toxicity.terms import Terms, mine_toxic_terms
from reelmine.llm.toxicity.voters import (
    BUILT_IN_VOTERS,
    Voter,
    apply_voters,
    build_mined_voters,
)
from reelmine.plans.lineage import SHUFFLE_CLEANUP_SETTINGS, materialize, scratch_scope
from reelmine.plans.ranking import top_k
from reelmine.session import using_settings

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
# Vote pattern counts are collected to the driver, so the number of patterns must be bounded.
MAX_VOTERS = 18

_LEXICON_PRECISION = 0.75
_FEATURE_PRECISION = 0.6
_L2_PENALTY = 0.1
_GRADIENT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the `voters` and `label_model` used to train it.

    `weights` has one entry for each of the `terms`, one for the text's length, and the intercept.
    """

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = BUILT_IN_VOTERS,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Fit the model on `docs` (`doc_id`, `text`) and optional `labels` (`doc_id`, `toxic`).

        The label model uses the votes on all documents. The mined lexicon and the classifier are
        each fitted on at most `max_examples` documents, sampled by id hash, and have at most
        `max_terms` terms. Null labels are ignored, an id with conflicting labels is toxic, and an
        id with several texts counts as one example. If `docs` is empty, every score is low.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        with scratch_scope(spark), using_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            known_labels = _known_labels(texts, labels)
            examples = _sample_examples(texts, known_labels, max_examples)
            mined_voters = build_mined_voters(
                mine_toxic_terms(examples, _LEXICON_PRECISION, max_terms)
            )
            voters = [*voters, *mined_voters]
            label_model, posteriors = _label_by_votes(texts, known_labels, voters)
            examples = materialize(_sample_examples(texts, posteriors, max_examples))
            terms = mine_toxic_terms(examples, _FEATURE_PRECISION, max_terms)
            return cls(
                voters, label_model, terms, _fit_logistic_regression(examples, terms)
            )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        terms, weights = self.terms, self.weights

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for batch in split_batches([pa.record_batch({"text": texts})], "text"):
                rows, columns, values = _build_sparse_features(batch["text"], terms)
                scores.append(logistic(np.bincount(rows, values * weights[columns])))
            return pa.array(np.concatenate(scores))

        return toxicity(text.cast("string"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if score >= 0.5, else 0) for every row.

        The score depends only on the text, which can be any length, so duplicate rows and rows with
        a null id are scored too. Other columns are ignored, and empty input returns no rows.
        """
        scored = docs.select("doc_id", self.score(col("text")).alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `judge` predicts to be toxic, preserving all columns."""
        return docs.filter(self.score(col("text")) < TOXICITY_THRESHOLD)


def _known_labels(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = texts.selectExpr("doc_id", "0 AS toxic").limit(0)
    targets = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(int(toxic) > 0) AS target"
    )
    return materialize(
        targets.dropna().groupBy("doc_id").agg(F.max("target").alias("target"))
    )


def _sample_examples(texts: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Sample `text` and `target` for at most `limit` ids, which also bounds the broadcast size.

    Near-duplicates usually share a word-trigram MinHash, which is used to deduplicate them.
    Otherwise every rare word in a heavily duplicated toxic text would be learned as a toxic term.
    """
    targets_by_id = (
        targets.dropna().groupBy("doc_id").agg(F.max("target").alias("target"))
    )
    sampled = targets_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples = top_k(
        texts.join(broadcast(sampled), "doc_id"), ["doc_id"], [desc("text")], 1
    )

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, i: Column) -> Column:
            return xxhash64(word, get(words, i + 1), get(words, i + 2))

        return array_min(transform(words, hash_trigram))

    dedup_key = xxhash64(let(split("text", " "), compute_minhash), F.round("target"))
    deduplicated = top_k(
        examples.withColumn("family", dedup_key), ["family"], ["doc_id"], 1
    )
    return deduplicated.select("text", "target")


def _label_by_votes(
    texts: DataFrame, known_labels: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and a `target` per `doc_id`: its known label or posterior."""
    if not 1 <= len(voters) <= MAX_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS} voters, mined ones included")
    doc_votes = materialize(
        apply_voters(texts, voters).join(known_labels, "doc_id", "left")
    )
    pattern_counts = doc_votes.groupBy("votes", "target").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("target", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)

    def unpack_votes(masks: np.ndarray) -> np.ndarray:
        return (masks[:, None] >> np.arange(len(voters)) & 1).astype(np.int8)

    is_toxic_voter = np.array([voter.says_toxic for voter in voters])
    model = LabelModel.fit(unpack_votes(patterns), counts, labels, is_toxic_voter)
    patterns = np.union1d(patterns, [0])
    posteriors = pa.table(
        {"votes": patterns, "posterior": model.posterior(unpack_votes(patterns))}
    )
    labelled = doc_votes.join(
        broadcast(texts.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, labelled.selectExpr("doc_id", "coalesce(target, posterior) AS target")


def _build_sparse_features(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Build the sparse feature matrix in COO format: row indices, column indices and values."""
    terms = Terms.of(texts)
    rows, columns, counts = terms.counts(pa.array(vocabulary, pa.string()))
    all_rows = np.arange(len(texts))
    return (
        np.concatenate([rows, all_rows, all_rows]),
        np.concatenate(
            [columns, np.repeat([len(vocabulary), len(vocabulary) + 1], len(texts))]
        ),
        np.concatenate(
            [np.log1p(counts), np.log1p(terms.words.per_row / 200), np.ones(len(texts))]
        ),
    )


def _featurize(
    terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        rows, *entries = _build_sparse_features(batch["text"], terms)
        list_arrays = [from_entries(rows, array, len(batch)) for array in entries]
        yield pa.record_batch(
            [batch["target"], *list_arrays], ["target", "columns", "values"]
        )


def _fit_logistic_regression(examples: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets by accelerated gradient descent.

    Term weights are constrained to be non-negative, and the length weight to be non-positive.
    """
    table = examples.mapInArrow(
        partial(_featurize, terms),
        "target double, columns array<bigint>, values array<double>",
    ).toArrow()
    targets = table["target"].to_numpy()
    (rows, columns), (_, values) = to_entries(table["columns"]), to_entries(
        table["values"]
    )

    n_weights = len(terms) + 2
    initial_weights = np.append(np.zeros(n_weights - 1), -3.0)
    lower = np.append(np.zeros(len(terms)), [-np.inf, -np.inf])
    upper = np.append(np.full(len(terms), np.inf), [0, np.inf])
    # An upper bound on the curvature along each weight gives a safe per-coordinate step size.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_weights) / 4
    )
    weights = lookahead = initial_weights
    for step in range(_GRADIENT_STEPS):
        errors = (
            logistic(np.bincount(rows, values * lookahead[columns], len(targets)))
            - targets
        )
        gradient = np.bincount(
            columns, values * errors[rows], n_weights
        ) + _L2_PENALTY * (lookahead - initial_weights)
        prev_weights = weights
        weights = (lookahead - gradient / (curvature + _L2_PENALTY)).clip(lower, upper)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
