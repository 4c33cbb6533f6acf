"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from reelmine.kernels.arrow import from_matrix
from reelmine.llm.batches import (
    Words,
    split_batches,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Maximum probability that a pair at the threshold shares no LSH band. Bands are as selective as
# this bound allows. The false negative rate is much lower for more similar pairs.
MISS_PROBABILITY = 2e-6
# Skip exact verification if a pair's estimate is over this many standard errors below threshold.
_STANDARD_ERRORS = 5
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and b-bit MinHash sketching.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's shingle set
    holds the 64-bit hashes of its distinct n-grams of `shingle_words` words; a shorter document
    forms a single shingle. Two documents are linked as near-duplicates if the Jaccard similarity
    of their sets is at least `threshold`. A signature stores the lowest `bits` bits of each of
    `n_hashes` MinHash values.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_hashes: int = 256
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if self.shingle_words < 1:
            raise ValueError(
                f"a shingle needs at least 1 word, not {self.shingle_words}"
            )
        if (
            self.bits not in (1, 2, 4, 8)
            or self.n_hashes < 1
            or self.n_hashes * self.bits % 64
        ):
            raise ValueError(
                "a signature must fill 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    @property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""

        def false_negative_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.n_hashes // rows)

        band_sizes = range(1, self.n_hashes + 1)
        return max(
            (
                rows
                for rows in band_sizes
                if false_negative_rate(rows) <= MISS_PROBABILITY
            ),
            default=1,
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute `n_shingles`, set `digest`, packed `signature` and LSH `bands` per `doc_id`."""
        return texts.mapInArrow(
            self._sketch,
            "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>, "
            "bands array<bigint>",
        )

    def full_sets(self, texts: DataFrame) -> DataFrame:
        """Compute the full set of `shingles` for each `doc_id`."""
        return texts.mapInArrow(
            self._full_sets, "doc_id bigint, shingles array<bigint>"
        )

    def differing_fields(self, left: Column, right: Column) -> Column:
        """Count the b-bit fields that differ between two packed signatures."""

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            difference = left_word.bitwiseXOR(right_word)
            for shift in self._shifts:
                difference = difference.bitwiseOR(shiftrightunsigned(difference, shift))
            return bit_count(difference.bitwiseAND(lit(self._low_bits).cast("bigint")))

        return aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, n: acc + n
        )

    def differing_fields_matrix(
        self, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise `differing_fields` between the rows of `left` and `right`."""
        difference = (left[:, None] ^ right[None]).view(np.uint64)
        for shift in self._shifts:
            difference |= difference >> np.uint64(shift)
        low_bits = np.int64(self._low_bits).view(np.uint64)
        return np.bitwise_count(difference & low_bits).sum(axis=2)

    def similarity(self, n_differing):
        """Estimate the Jaccard similarity, correcting for random b-bit collisions."""
        return 1 - n_differing / (self.n_hashes * (1 - 0.5**self.bits))

    def is_plausible(self, n_differing):
        """Check if the estimate is high enough to verify the pair. Accepts a column or an array."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_hashes)
            / no_collision_prob
        )
        return (
            self.similarity(n_differing)
            >= self.threshold - _STANDARD_ERRORS * std_error
        )

    def is_link(self, n_intersection, n_union):
        """Check the Jaccard threshold in exact integer arithmetic. Accepts columns or arrays."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return n_intersection * threshold.denominator >= n_union * threshold.numerator

    @property
    def _shifts(self) -> list[int]:
        return [shift for shift in (1, 2, 4) if shift < self.bits]

    @property
    def _low_bits(self) -> int:
        """A signed 64-bit mask with the lowest bit of every field set."""
        return (
            -1
            if self.bits == 1
            else sum(1 << offset for offset in range(0, 64, self.bits))
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.split(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so shingles never span texts and a short text still fills one shingle.
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.per_row + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.rows] = hashes[words.codes]
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], padded[shift:])

        counts = np.maximum(words.per_row - padding, np.minimum(words.per_row, 1))
        shingles = shingles[concat_ranges(offsets[:-1], counts)]
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in pairwise(lengths_to_offsets(counts))
        )
        return [
            doc_shingles[run_starts(doc_shingles)] for doc_shingles in sorted_shingles
        ]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash value of each shingle set under each hash function."""
        rng = np.random.RandomState(self.seed)
        multipliers, increments = rng.randint(0, 1 << 32, (2, self.n_hashes), np.uint32)
        multipliers |= 1
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(values), _SHINGLES_PER_STEP):
                permuted = (
                    values[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                permuted += increments
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
        # The low bits of a linear hash collide for all functions or none, so mix in the high bits.
        mixed = combine_hashes(
            min_hashes.astype(np.uint64), multipliers.astype(np.uint64)
        )
        return mixed ^ (mixed >> np.uint64(32))

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_rows = self.band_rows
        bit_offsets = np.arange(0, 64, self.bits, dtype=np.uint64)
        for batch in split_batches(batches, "text"):
            shingle_sets = self._shingle_sets(batch["text"])
            min_hashes = self._minima(shingle_sets)
            fields = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
                len(shingle_sets), -1, len(bit_offsets)
            )
            signatures = np.bitwise_or.reduce(fields << bit_offsets, axis=2)
            banded = min_hashes[:, : self.n_hashes // band_rows * band_rows].reshape(
                len(shingle_sets), -1, band_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": from_matrix(signatures.view(np.int64)),
                    "bands": from_matrix(banded.sum(axis=2).view(np.int64)),
                }
            )

    def _full_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = [
                doc_shingles.view(np.int64)
                for doc_shingles in self._shingle_sets(batch["text"])
            ]
            shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})
