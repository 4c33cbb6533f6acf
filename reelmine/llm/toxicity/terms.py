"""Extract terms from text and mine those associated with toxicity in labelled examples.

A term is a lowercase word, or a stem such as `idio*`, which matches all longer words with that
prefix. Stems capture inflected and compound insults in any language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelmine.llm.batches import Words, split_batches, from_bytes, run_starts, to_bytes

STEM_LENGTHS = range(3, 9)
# Repeats of a term add evidence, but are capped per text so that no single text dominates.
_MAX_EVIDENCE_PER_TEXT = 3
# Pseudocount of non-toxic evidence added to every term.
_PRIOR_EVIDENCE = 2
_MIN_TOXIC_TEXTS = 2.5
_EXPLAINED_FRACTION = 0.9
_PUNCTUATION_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Terms:
    """A tokenized batch of texts. `forms` holds each distinct word and its stems."""

    words: Words
    forms: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize `texts` on whitespace and punctuation."""
        data, offsets = to_bytes(texts)
        words = Words.split(
            from_bytes(_PUNCTUATION_TO_SPACES.take(data), offsets, pa.string())
        )
        normalized = pc.utf8_lower(
            pc.utf8_trim(words.distinct, "¡¿«»‹›‘’‚“”„…–—\u00a0")
        )
        lengths = pc.utf8_length(normalized)
        stems = [
            pc.if_else(
                pc.greater(lengths, length),
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
                ),
                None,
            )
            for length in STEM_LENGTHS
        ]
        return cls(words, pa.concat_arrays([normalized, *stems]))

    def lookup(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each form (row) of each distinct word (column), or -1."""
        term_ids = pc.index_in(self.forms, vocabulary).fill_null(-1).to_numpy()
        return term_ids.reshape(len(STEM_LENGTHS) + 1, -1)

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies in COO format: text rows, vocabulary indices and counts."""
        term_ids = self.lookup(vocabulary)
        matched = np.flatnonzero((term_ids >= 0).any(axis=0)[self.words.codes])
        rows = self.words.rows[matched].astype(np.int64) << 32
        codes = self.words.codes[matched]
        keys = np.concatenate(
            [(rows | form_ids[codes])[form_ids[codes] >= 0] for form_ids in term_ids]
        )
        keys.sort()
        starts = run_starts(keys)
        return (
            keys[starts] >> 32,
            keys[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(keys)),
        )


def mine_toxic_terms(
    examples: DataFrame, min_precision: float, limit: int
) -> list[str]:
    """Return up to `limit` terms that occur mostly in toxic texts, strongest evidence first.

    `examples` has the columns `text` and `target`, the probability that the text is toxic.
    """
    partial_sums = examples.mapInArrow(
        _aggregate_term_evidence,
        "term string, toxic_texts double, toxic double, total double",
    )
    top_terms = (
        partial_sums.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic_texts", "toxic", "total")))
        .withColumn("precision", expr(f"toxic / (total + {_PRIOR_EVIDENCE})"))
        .filter(f"toxic_texts >= {_MIN_TOXIC_TEXTS} AND precision >= {min_precision}")
        .orderBy(expr("round(toxic * precision, 6)").desc(), "term")
        .limit(limit)
    )
    rows = top_terms.collect()
    # Scale the threshold: in larger samples, more rare terms occur in toxic texts by chance.
    noise_threshold = math.log2(max((row.toxic_texts for row in rows), default=1)) - 1
    return _drop_redundant_stems(
        {row.term: row.toxic for row in rows if row.toxic_texts > noise_threshold}
    )


def _drop_redundant_stems(evidence: dict[str, float]) -> list[str]:
    """Drop stems whose evidence comes mostly from one longer term, e.g. `stu*` from `stupid`."""
    redundant_stems = {
        stem
        for term, term_evidence in evidence.items()
        for stem in (f"{term[:length]}*" for length in range(len(term.rstrip("*"))))
        if term_evidence >= _EXPLAINED_FRACTION * evidence.get(stem, 0)
    }
    return [term for term in evidence if term not in redundant_stems]


def _aggregate_term_evidence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        terms = Terms.of(batch["text"])
        vocabulary = terms.forms.drop_null().unique()
        rows, term_ids, counts = terms.counts(vocabulary)
        targets = batch["target"].to_numpy()[rows]
        evidence = np.minimum(counts, _MAX_EVIDENCE_PER_TEXT)
        sums = [
            np.bincount(term_ids, weights, len(vocabulary)).astype(float)
            for weights in (targets, targets * evidence, evidence)
        ]
        yield pa.record_batch(
            [vocabulary, *sums], ["term", "toxic_texts", "toxic", "total"]
        )
