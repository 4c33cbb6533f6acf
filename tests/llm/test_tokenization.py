"""Test the Viterbi tokenizer for parity with SentencePiece and lossless round trips."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import col
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelmine.llm import queries
from reelmine.llm.tokenization.tokenizer import Tokenizer
from tests.llm.support import create_corpus, generate_text, read_sample_rows
from tests.support import assert_same_rows, stored


@pytest.fixture(scope="module")
def bpe_model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture
def unigram_model(bpe_model, tmp_path) -> Path:
    """Reuse the BPE vocabulary with random log probabilities, coarse enough to tie often."""
    model = model_format.ModelProto.FromString(bpe_model.read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(2, 12)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    return tmp_path / "unigram.model"


@pytest.mark.parametrize("kind", ["bpe_model", "unigram_model"])
def test_token_ids_match_sentencepiece(spark, request, kind):
    path = request.getfixturevalue(kind)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(1)
    pieces = [
        reference.id_to_piece(i).replace("▁", " ")
        for i in range(259, reference.vocab_size())
    ]
    texts = [
        None,
        "",
        " ",
        "a" * 3000,
        "=" * 77,
        "</s><unk><0x41>",
        "\0\t\r\n",
        "𓀀😀 ǅ\ufffd",
        "a▁ ▁b",
    ]
    texts += [f"{' ' * n}x{' ' * n}" for n in range(40)] + [generate_text(0, 50_000)]
    texts += [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, 40_000])], k=30))
        for _ in range(3000)
    ]
    docs = [*enumerate(texts), (None, "no id"), (2, " ")]
    expected = [
        (doc_id, ids, len(ids), "▁" not in (text or ""))
        for doc_id, text in docs
        for ids in [reference.encode(text or "")]
    ]
    assert_same_rows(Tokenizer(path).tokenize(create_corpus(spark, docs)), expected)


@pytest.mark.parametrize("kind", ["bpe_model", "unigram_model"])
def test_long_runs_without_word_boundaries_match_sentencepiece(spark, request, kind):
    path = request.getfixturevalue(kind)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rng = random.Random(2)
    texts = ["a" * 100_001, "abc" * 7000, " " * 5000]
    texts += [
        "".join(rng.choices("acgt", k=n)) for n in [*range(28, 300), 1024, 1025, 40_000]
    ]
    result = (
        Tokenizer(path)
        .tokenize(create_corpus(spark, enumerate(texts)))
        .drop("n_tokens")
    )
    assert_same_rows(
        result, [(i, reference.encode(text), True) for i, text in enumerate(texts)]
    )


def test_encodes_and_decodes_columns(spark, bpe_model):
    tokenizer = Tokenizer(bpe_model)
    docs = [(1, "  two\nlines 𓀀 "), (2, ""), (3, None)]
    decoded_df = create_corpus(spark, docs).select(
        "doc_id", tokenizer.decode(tokenizer.encode(col("text")))
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in docs])

    cases = [
        ([1, 264, 2], "a"),
        (None, None),
        ([264, 99_999, None], "a ⁇  ⁇ "),
        ([258], "\ufffd"),
    ]
    ids_df = stored(
        spark, [(i, ids) for i, (ids, _) in enumerate(cases)], "i int, ids array<int>"
    )
    expected = [(i, text) for i, (_, text) in enumerate(cases)]
    assert_same_rows(ids_df.select("i", tokenizer.decode(col("ids"))), expected)
    assert tokenizer.tokenize(create_corpus(spark, [])).count() == 0


def test_rejects_model_with_lossy_normalization(bpe_model, tmp_path):
    model = model_format.ModelProto.FromString(bpe_model.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        Tokenizer(tmp_path / "lossy.model")


def test_sample_corpus_matches_sentencepiece(spark, data_root, bpe_model):
    data_dir = data_root / "sf0.01"
    reference = sentencepiece.SentencePieceProcessor(str(bpe_model))
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    result = queries.document_tokens(spark, str(data_dir)).drop("n_tokens")
    assert_same_rows(
        result, [(doc_id, reference.encode(text), True) for doc_id, text in docs]
    )
