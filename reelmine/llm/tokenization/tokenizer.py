"""Encode and decode texts. Both are narrow transformations, with no shuffle or collect."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelmine.llm.batches import split_batches, from_bytes, lengths_to_offsets, to_bytes
from reelmine.llm.frames import select_texts
from reelmine.llm.tokenization.viterbi import Segmenter
from reelmine.llm.tokenization.vocabulary import SPACE_MARK, Vocabulary

# Larger batches have a higher share of duplicate words, which are only segmented once.
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 500


class Tokenizer:
    """Wraps a SentencePiece model file (see `Vocabulary.load`). Executors don't need the file."""

    def __init__(self, model_path: str | Path):
        self.vocabulary = Vocabulary.load(model_path)

    def encode(self, text: Column) -> Column:
        """Encode text of any length into the model's token ids, without BOS or EOS tokens.

        Null or empty text produces no ids. Out-of-vocabulary characters use byte fallback, and
        control token strings such as `</s>` are treated as ordinary text.
        """
        vocabulary = self.vocabulary

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = Segmenter(vocabulary)
            for texts in batches:
                chunks = split_batches(
                    [pa.record_batch({"text": texts})], "text", _ENCODE_BATCH_BYTES
                )
                yield pa.concat_arrays(
                    [_encode(c["text"], vocabulary, segmenter) for c in chunks]
                )

        return encode_pieces(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids into text. Null input returns null.

        This inverts `encode`, except that the model can't distinguish U+2581 from a space. Control
        ids are skipped, null and unknown ids decode to the model's unknown-token string, and invalid
        UTF-8 bytes decode to U+FFFD.
        """
        vocabulary = self.vocabulary

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            surfaces = pa.array(vocabulary.surfaces, pa.binary())
            for id_lists in batches:
                starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
                chunks = (id_lists.slice(start, _DECODE_BATCH_ROWS) for start in starts)
                yield pa.concat_arrays(
                    [_decode(chunk, vocabulary, surfaces) for chunk in chunks]
                )

        return decode_pieces(ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

        `round_trip` is true if the ids decode back to the original text. Rows are encoded
        independently, including duplicates and rows with a null id. Null text is treated as empty,
        other columns are ignored, and empty input returns no rows.
        """
        vocabulary = self.vocabulary

        def encode_and_check(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = Segmenter(vocabulary)
            surfaces = pa.array(vocabulary.surfaces, pa.binary())
            for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
                ids = _encode(batch["text"], vocabulary, segmenter)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(
                            _decode(ids, vocabulary, surfaces), batch["text"]
                        ),
                    }
                )

        return select_texts(docs).mapInArrow(
            encode_and_check,
            "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean",
        )


def _encode(texts: pa.Array, vocabulary: Vocabulary, segmenter: Segmenter) -> pa.Array:
    """Encode a batch, segmenting each distinct word once. Words include their leading spaces."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
    if vocabulary.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
    data, offsets = to_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    if vocabulary.splits_at_spaces:
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
    ids_per_word = _encode_words(words.dictionary, vocabulary, segmenter).take(
        words.indices
    )
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(boundaries.searchsorted(offsets)), ids_per_word.values
    )


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, segmenter: Segmenter
) -> pa.Array:
    data, offsets = to_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_char_start = data & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_char_start)
    pieces = segmenter.segment(code_points.astype(np.uint64), char_offsets[offsets])

    # Emit each piece at its first byte. Unknown characters fall back to one token per byte.
    pieces = pieces[char_offsets[1:] - 1]
    is_unknown = pieces == vocabulary.unknown_id
    is_emitted = is_unknown | is_char_start & (pieces >= 0)
    ids = np.where(is_unknown, vocabulary.byte_ids[data], pieces)[is_emitted]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_emitted)[offsets].astype(np.int32), ids
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary, surfaces: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, vocabulary.unknown_id)
    data, offsets = to_bytes(surfaces.take(ids))
    offsets = offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    dummy_prefix = " " if vocabulary.adds_space else ""
    texts = [
        text.decode(errors="replace").removeprefix(dummy_prefix)
        for text in from_bytes(data, offsets, pa.binary()).to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.array(id_lists.is_null()))
