"""Build the suffix array and permuted longest common prefix (LCP) array of a shard.

Implements SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the irreducible LCP algorithm
(Kärkkäinen, Manzini and Puglisi, 2009), vectorized with NumPy.
"""

import numpy as np

from reelmine.llm.batches import lengths_to_offsets, concat_ranges


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=text[:-1], dtype=np.int16)
    return _sort_suffixes(text)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on `text`, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) positions, in any order, sorts the LMS substrings.
    lms_idx = np.full(len(text), -1, np.int32)
    lms_idx[lms_starts] = np.arange(len(lms_starts))
    order = lms_idx[buckets.induce(lms_starts)]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_starts, order)

    # Break ties between equal substrings recursively. Comparisons never continue past a unique
    # rank, so the reduced text only needs the first of each run of unique ranks.
    is_tied = np.bincount(ranks)[ranks] > 1
    if is_tied.any():
        reduced_idx = np.flatnonzero(is_tied | np.roll(is_tied, 1))
        is_used = np.bincount(ranks[reduced_idx]) > 0
        reduced_text = np.append(np.cumsum(is_used)[ranks[reduced_idx]], 0).astype(
            np.int32
        )
        sorted_idx = reduced_idx[_sort_suffixes(reduced_text)[1:]]
        order[is_tied[order]] = sorted_idx[is_tied[sorted_idx]]
    return buckets.induce(lms_starts[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those smaller than the next suffix at the first differing symbol."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[changes] < text[changes + 1]
    return np.append(np.repeat(is_ascending, np.diff(changes, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted order."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new)[1:]
    positions = concat_ranges(starts[candidates], lengths[candidates])
    shifts = np.repeat(starts[candidates - 1] - starts[candidates], lengths[candidates])
    differs = text[positions] != text[positions + shifts]
    is_new[candidates] = np.logical_or.reduceat(
        differs, lengths_to_offsets(lengths[candidates])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new)
    return ranks


class _Buckets:
    """Suffix array buckets, one per leading symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self.borders = lengths_to_offsets(sizes)
        self.holds_larger = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        # Each suffix's preceding symbol if it is L-type (larger) or S-type (smaller) respectively,
        # otherwise -1.
        self.larger_before = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self.smaller_before = np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1)

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        """Induce the order of L-type suffixes from the LMS suffixes, then S-type from L-type."""
        sa = np.zeros(len(self.text), np.int32)
        _append_to_buckets(
            sa, self.borders[1::2].copy(), self.text[lms_starts], lms_starts
        )
        _induce_sort(
            sa, self.borders[:-1:2].copy(), self.larger_before, self.holds_larger
        )
        is_pending = ~self.holds_larger
        is_pending[0] = False
        _induce_sort(
            sa[::-1],
            len(sa) - self.borders[2::2],
            self.smaller_before,
            is_pending[::-1],
        )
        return sa


def _induce_sort(
    sa: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray, is_pending: np.ndarray
) -> None:
    """Scan `sa` once, inserting each suffix's predecessor at the head of its bucket.

    All slots before the next pending slot are final, so they are processed as one batch.
    """
    pending_bytes = bytearray(is_pending.tobytes())
    is_pending = np.frombuffer(pending_bytes, bool)
    start = 0
    while (stop := pending_bytes.find(1, start)) >= 0:
        suffixes = sa[start:stop]
        symbols = prev_symbols.take(suffixes)
        valid = (symbols >= 0).nonzero()[0]
        is_pending[
            _append_to_buckets(sa, heads, symbols.take(valid), suffixes.take(valid) - 1)
        ] = False
        start = stop


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Append suffixes to their symbols' buckets in input order, and return the slots written."""
    by_symbol = _radix_order(symbols, len(heads))
    symbols, indices = symbols.take(by_symbol).astype(np.int64), np.arange(len(symbols))
    group_starts = indices.copy()
    group_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads.take(symbols) + indices - np.maximum.accumulate(group_starts)
    sa[slots] = suffixes.take(by_symbol)
    heads[symbols] = slots + 1
    return slots


def _radix_order(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return a stable argsort of `symbols` in linear time, using NumPy's 16-bit radix sort."""
    order = symbols.astype(np.uint16).argsort(kind="stable")
    if n_symbols <= 1 << 16:
        return order
    return order.take(
        (symbols.take(order) >> 16).astype(np.uint16).argsort(kind="stable")
    )


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `sa`, in text order."""
    n = len(data)
    previous = np.full(n, n, np.int64)
    previous[sa[1:]] = sa[:-1]
    # Only irreducible values need a comparison. The rest equal the preceding value minus one.
    irreducible = np.flatnonzero(
        (np.diff(previous, prepend=n) != 1) | (np.roll(data, 1) != data[previous - 1])
    )
    ends = np.zeros(n, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(n)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] += trailing_zeros // 8
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
