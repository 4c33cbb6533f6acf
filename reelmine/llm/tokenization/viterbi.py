"""Vectorized Viterbi segmentation that searches the lattices of equal-length words as a batch.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, so
their sum is meaningless. However, a segmentation matches the BPE output if and only if every pair
of adjacent pieces stays separate when BPE is applied to that pair alone (Berglund and van der Merwe,
2023). Running the same search with all other transitions disallowed reproduces the model's ids.
"""

from itertools import pairwise

import numpy as np

from reelmine.llm.batches import HASH_MULTIPLIER, run_starts
from reelmine.llm.tokenization.vocabulary import Vocabulary, extend_keys

# Number of slots (a prime) in the piece-pair cache.
_MEMO_SLOTS = 2_097_143
# Longer words rarely share a length, so they are bucketed by power of two and padded.
_LONG_WORD = 32
# With fewer long words than this, batching doesn't pay off and each is searched individually.
_MIN_LONG_WORDS = 8
_POSITIONS_PER_BLOCK = 1024


class Segmenter:
    """Per-task Viterbi segmenter that caches which transitions are valid."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._longest = int(vocabulary.lengths.max())
        self._key_shifts = HASH_MULTIPLIER ** vocabulary.lengths.astype(np.uint64)
        self._memo = np.full(_MEMO_SLOTS, -1, np.int64)

    def segment(self, code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each character, or -1 if none starts there.

        Words are also split between characters that are never adjacent in any piece. This doesn't
        affect the result, and keeps lattices short for scripts written without spaces.
        """
        pair_keys = extend_keys(
            extend_keys(np.uint64(0), code_points[:-1]), code_points[1:]
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._vocabulary.inner_pairs.find(pair_keys) < 0
        is_boundary[word_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        by_length = np.argsort(np.diff(boundaries))
        starts = boundaries[by_length]
        lengths = np.diff(boundaries)[by_length]
        buckets = np.where(
            lengths > _LONG_WORD, _LONG_WORD + np.log2(lengths) // 1, lengths
        )

        ids = np.empty(len(code_points), np.int32)
        for start, stop in pairwise([*run_starts(buckets), len(lengths)]):
            steps = np.arange(lengths[stop - 1])[:, None]
            positions = steps + starts[start:stop]
            in_word = steps < lengths[start:stop]
            words = code_points.take(positions, mode="clip")
            if len(steps) > _LONG_WORD and stop - start < _MIN_LONG_WORDS:
                backpointers = np.column_stack(
                    [self._search_alone(word) for word in words.T]
                )
            else:
                backpointers = self._search(words)
            ids[positions[in_word]] = self._trace_back(
                backpointers, lengths[start:stop]
            )[in_word]
        return ids

    def _search(self, words: np.ndarray) -> np.ndarray:
        """Return backpointers: the best path's last piece at each position (row) of each word."""
        length, n_words = words.shape
        word_idx = np.arange(n_words)
        keys = np.zeros((length, n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words), np.float32)
        backpointers = np.full(
            (length + 1, n_words), self._vocabulary.unknown_id, np.int32
        )
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            keys[starts] = extend_keys(keys[starts], words[end - 1])
            pieces = self._vocabulary.pieces.find(keys[starts])
            pieces[-1, pieces[-1] < 0] = self._vocabulary.unknown_id
            totals = best_scores[starts] + self._step_scores(
                backpointers[starts], pieces
            )
            best_idx = totals.argmax(axis=0), word_idx
            best_scores[end], backpointers[end] = totals[best_idx], pieces[best_idx]
        return backpointers

    def _search_alone(self, word: np.ndarray) -> np.ndarray:
        """Like `_search`, but for one long word, vectorizing lookups and scoring across positions.

        The lattice has `max_len - 1` padding rows followed by one row per position. Each row holds
        the pieces that end at that position, longest first.
        """
        max_len = self._longest
        lattice = np.full((len(word) + max_len, max_len), -1, np.int32)
        keys = np.zeros(len(word) + 1, np.uint64)
        for length in range(1, max_len + 1):
            keys = extend_keys(keys[:-1], word[length - 1 :])
            lattice[max_len - 1 + length :, -length] = self._vocabulary.pieces.find(
                keys
            )
        lattice[lattice[:, -1] < 0, -1] = self._vocabulary.unknown_id

        cols = np.arange(max_len)
        best_scores = np.zeros(len(lattice), np.float32)
        best_cols = np.full(len(lattice), max_len - 1)
        for block_start in range(max_len, len(lattice), _POSITIONS_PER_BLOCK):
            ends = np.arange(
                block_start, min(block_start + _POSITIONS_PER_BLOCK, len(lattice))
            )
            previous = lattice[ends[:, None] - max_len + cols]
            pieces = np.where(previous >= 0, lattice[ends, :, None], -1)
            for end, scores in zip(ends.tolist(), self._step_scores(previous, pieces)):
                totals = (
                    best_scores[end - max_len : end]
                    + scores[cols, best_cols[end - max_len : end]]
                )
                best_cols[end] = col = totals.argmax()
                best_scores[end] = totals[col]
        return lattice[np.arange(len(lattice)), best_cols][max_len - 1 :]

    def _trace_back(self, backpointers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ids = np.full(backpointers[1:].shape, -1, np.int32)
        word_idx = np.arange(len(lengths))
        positions = lengths
        while len(word_idx):
            pieces = backpointers[positions, word_idx]
            positions = positions - self._vocabulary.lengths[pieces]
            ids[positions, word_idx] = pieces
            word_idx = word_idx[positions > 0]
            positions = positions[positions > 0]
        return ids

    def _step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        scores = np.full(pieces.size, -np.inf, np.float32)
        edges = (pieces.ravel() >= 0).nonzero()[0]
        if self._vocabulary.halves is None:
            scores[edges] = self._vocabulary.scores[pieces.take(edges)]
        else:
            scores[
                edges[self._may_follow(previous.take(edges), pieces.take(edges))]
            ] = 0
        return scores.reshape(pieces.shape)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return memoized `_stay_apart` results. Each slot packs a pair id and its result bit."""
        pair_ids = left.astype(np.int64) * len(self._key_shifts) + right
        slots = pair_ids % _MEMO_SLOTS
        entries = self._memo.take(slots)
        misses = (entries >> 1 != pair_ids).nonzero()[0]
        if len(misses):
            entries[misses] = pair_ids[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE on each pair's characters never merges across the piece boundary.

        Merges next to the boundary are undone in reverse order. A piece spanning the boundary would
        have formed if it outranks the merges that consumed its two halves. Ties go to the leftmost.
        """
        vocabulary = self._vocabulary
        is_valid = np.ones(len(left), bool)
        pair_idx = np.flatnonzero(
            (left != vocabulary.unknown_id) & (right != vocabulary.unknown_id)
        )
        left, right = left[pair_idx], right[pair_idx]
        left_parent_score = right_parent_score = np.full(
            len(pair_idx), -np.inf, np.float32
        )
        while len(pair_idx):
            keys = (
                vocabulary.keys[left] * self._key_shifts[right] + vocabulary.keys[right]
            )
            merged = vocabulary.pieces.find(keys)
            score = vocabulary.scores[merged]
            would_merge = (
                (merged >= 0)
                & (score > left_parent_score)
                & (score >= right_parent_score)
            )
            is_valid[pair_idx[would_merge]] = False

            left_half = vocabulary.halves[left, 1]
            right_half = vocabulary.halves[right, 0]
            left_score = np.where(left_half >= 0, vocabulary.scores[left], np.inf)
            right_score = np.where(right_half >= 0, vocabulary.scores[right], np.inf)
            undo_left = left_score < right_score
            is_active = ~would_merge & ((left_half >= 0) | (right_half >= 0))
            pair_idx = pair_idx[is_active]
            left = np.where(undo_left, left_half, left)[is_active]
            right = np.where(undo_left, right, right_half)[is_active]
            left_parent_score = np.where(undo_left, left_score, left_parent_score)[
                is_active
            ]
            right_parent_score = np.where(undo_left, right_parent_score, right_score)[
                is_active
            ]
        return is_valid
