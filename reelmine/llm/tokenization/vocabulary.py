"""Array-backed SentencePiece vocabulary: sorted hash keys for lookup, surface forms for decoding."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelmine.llm.batches import HASH_MULTIPLIER

SPACE_MARK = "\u2581"
# An unknown character scores this much below the lowest-scoring piece of a unigram model.
_UNKNOWN_PENALTY = 10
_FILTER_SHIFT = np.uint64(44)


def text_key(text: str) -> int:
    """Return the rolling hash of a piece. `extend_keys` is the vectorized step of the same hash."""
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * int(HASH_MULTIPLIER) % 2**64
    return key


def extend_keys(keys: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Return the rolling hashes after appending one character to each text."""
    return (keys + code_points + np.uint64(1)) * HASH_MULTIPLIER


class KeyTable:
    """Looks up hash keys by binary search, with a bitmap prefilter that rejects most misses."""

    def __init__(self, values: dict[int, int]):
        keys = sorted(values)
        self._keys = np.array(keys, np.uint64)
        self._values = np.array([values[key] for key in keys], np.int32)
        self._may_hold = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self._may_hold[self._keys >> _FILTER_SHIFT] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        result = np.full(keys.size, -1, np.int32)
        candidates = (
            self._may_hold.take((keys >> _FILTER_SHIFT).view(np.int64))
            .ravel()
            .nonzero()[0]
        )
        probe_keys = keys.take(candidates)
        positions = self._keys.searchsorted(probe_keys)
        is_match = self._keys.take(positions, mode="clip") == probe_keys
        result[candidates[is_match]] = self._values[positions[is_match]]
        return result.reshape(keys.shape)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model as arrays indexed by piece id, with space marks replaced by spaces.

    `pieces` looks up the ids that can appear in an encoding, and `inner_pairs` the character
    bigrams that occur within those pieces. For a BPE model, `halves` holds the ids of the two
    pieces that each piece is merged from, or -1.
    """

    pieces: KeyTable
    inner_pairs: KeyTable
    keys: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    halves: np.ndarray | None
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: list[bytes]
    adds_space: bool
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a unigram or BPE model file.

        The model must be lossless, as is usual for language models: byte fallback, and no
        normalisation or user-defined symbols. Other models raise `ValueError` to avoid wrong ids.
        """
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        _validate_model(model)
        piece_types = model.SentencePiece
        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        ids = {
            texts[i]: i
            for i, piece in enumerate(model.pieces)
            if piece.type == piece_types.NORMAL
        }
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        unknown_id = model.trainer_spec.unk_id
        scores[unknown_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY

        surfaces = [text.encode() for text in texts]
        byte_ids = np.zeros(256, np.int32)
        surfaces[unknown_id] = model.trainer_spec.unk_surface.encode()
        for i, piece in enumerate(model.pieces):
            if piece.type == piece_types.BYTE:
                surfaces[i] = bytes.fromhex(piece.piece[3:-1])
                byte_ids[surfaces[i][0]] = i
            elif piece.type == piece_types.CONTROL:
                surfaces[i] = b""

        merge_pairs = None
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            merge_pairs = np.full((len(texts), 2), -1, np.int32)
            priorities = {text: float(scores[i]) for text, i in ids.items()}
            for text, i in ids.items():
                merge_pairs[i] = [
                    ids.get(part, -1) for part in _last_merge(text, priorities)
                ]
            ids = {
                text: i
                for text, i in ids.items()
                if len(text) == 1 or merge_pairs[i].min() >= 0
            }

        bigrams = {left + right for text in ids for left, right in pairwise(text)}
        return cls(
            pieces=KeyTable({text_key(text): i for text, i in ids.items()}),
            inner_pairs=KeyTable(dict.fromkeys(map(text_key, bigrams), 0)),
            keys=np.array(list(map(text_key, texts)), np.uint64),
            lengths=np.array([len(text) if text in ids else 1 for text in texts]),
            scores=scores,
            halves=merge_pairs,
            byte_ids=byte_ids,
            unknown_id=unknown_id,
            surfaces=surfaces,
            adds_space=model.normalizer_spec.add_dummy_prefix,
            splits_at_spaces=not any(" " in text.lstrip(" ") for text in ids),
        )


def _validate_model(model) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError("models that normalise text are not supported")
    if not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "the model must have byte fallback, and mark spaces before words"
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")


def _last_merge(text: str, priorities: dict[str, float]) -> list[str | None]:
    """Return the two parts of a piece's final BPE merge, or `[None, None]` if no merge forms it."""
    parts, min_priority = list(text), np.inf
    while len(parts) > 2:
        pair_priorities = [
            priorities.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best = pair_priorities.index(max(pair_priorities))
        min_priority = min(min_priority, pair_priorities[best])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    if len(parts) < 2 or min_priority == -np.inf:
        return [None, None]
    if min_priority < priorities[text]:
        raise ValueError(f"the BPE piece {text!r} ranks before one of its own parts")
    return parts
