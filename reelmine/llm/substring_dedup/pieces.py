"""Split texts into pieces so that identical byte windows are always routed to the same shard.

A window's anchor is its minimizer: the minimum hash over its substrings of a fixed length. It
depends only on the window's bytes. A piece is a run of consecutive windows with the same anchor.
Hashes are used only for partitioning, so a collision adds work but never changes the result.
"""

from dataclasses import dataclass

import numpy as np

from reelmine.llm.batches import combine_hashes, run_starts

# Number of windows hashed per block, chosen so the arrays fit in the CPU cache.
_BLOCK_WINDOWS = 1 << 14


@dataclass(frozen=True)
class Pieces:
    """Parallel arrays, one entry per piece. `recurs` flags pieces that may repeat a window."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
    ) -> "Pieces":
        """Split the texts at `offsets` in `data` so each window belongs to exactly one piece.

        `window` and `anchor` are the byte lengths of a window and of its hashed substrings.
        """
        blocks = [
            _find_anchor_runs(
                data[start : start + _BLOCK_WINDOWS + window - 1], start, window, anchor
            )
            for start in range(0, max(len(data) - window + 1, 1), _BLOCK_WINDOWS)
        ]
        run_offsets, anchors, recurs = map(np.concatenate, zip(*blocks))

        # Runs can cross text boundaries, so trim them to windows that lie within a single text.
        last_starts = offsets[1:] - window
        splits = np.sort(
            np.concatenate([run_offsets, offsets[:-1], last_starts + 1]).clip(0)
        )
        rows = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        is_piece = (splits[:-1] <= last_starts[rows]) & (np.diff(splits) > 0)
        rows = rows[is_piece]
        starts = splits[:-1][is_piece]
        n_windows = np.diff(splits)[is_piece]
        run_idx = np.searchsorted(run_offsets, starts, "right") - 1
        return cls(
            rows, starts - offsets[rows], n_windows, anchors[run_idx], recurs[run_idx]
        )


def _find_anchor_runs(
    block: np.ndarray, offset: int, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return each window run's start offset, anchor, and whether the anchor recurs in the run."""
    hashes_per_window = window - anchor + 1
    hashes = _sliding_reduce(block.astype(np.uint64), anchor, combine_hashes)
    minimizers = _sliding_reduce(hashes, hashes_per_window, np.minimum)
    starts = run_starts(minimizers)
    is_recurrence = hashes[hashes_per_window - 1 :] == minimizers
    is_recurrence[starts] = False
    recurs = np.logical_or.reduceat(is_recurrence, starts)
    return offset + starts, minimizers[starts].view(np.int64), recurs


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values
