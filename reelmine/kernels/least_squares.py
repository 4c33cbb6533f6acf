"""One half-iteration of alternating least squares (ALS) for a single user or movie block.

Sender and receiver both sort factor vectors by id, so the vectors are shuffled without their ids.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmine.kernels.arrow import (
    from_bytes,
    from_entries,
    from_matrix,
    to_bytes,
    to_values,
)

BLOCK_SCHEMA = "block int, layout binary"
MESSAGE_SCHEMA = """block int, sender int, rounded boolean, vectors binary,
    ids array<bigint>, counts array<bigint>, sums array<double>"""
FACTOR_SCHEMA = "id bigint, n bigint, factors array<float>"
_RATINGS_PER_BATCH = 16_384
_QUANTIZATION_BITS = 15


def build_block_layout(rows: pa.Table, n_blocks: int) -> pa.Table:
    """Build a block's `BLOCK_SCHEMA` row from (id, other, other_block, rating, reads, sends) rows.

    `reads` marks ratings whose opposite vector is received by this block, and `sends` marks those
    whose local vector is sent to the opposite block. The layout stores each id's `counts` ratings
    contiguously, with `slots` indexing into the received vectors. `routes` lists the rows whose
    vectors are sent to each opposite block; `served_ids` receive partial sums instead.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("other_block", "other", "id")]
    )
    other, other_block, ratings, reads, sends = (
        rows[name].to_numpy()
        for name in ("other", "other_block", "rating", "reads", "sends")
    )
    if not np.isfinite(ratings).all():
        raise ValueError("ratings must be finite 32-bit numbers")
    ids, local_idx = np.unique(rows["id"].to_numpy(), return_inverse=True)
    id_order = local_idx[reads].argsort(kind="stable")
    route_keys = np.sort(
        other_block[sends].astype(np.int64) * len(ids) + local_idx[sends]
    )
    route_blocks, routes = np.divmod(route_keys[_run_start_mask(route_keys)], len(ids))
    served = np.flatnonzero(~sends)
    served_starts = np.flatnonzero(_run_start_mask(other[served]))
    columns = {
        "ids": ids,
        "counts": np.bincount(local_idx[reads], minlength=len(ids)),
        "slots": (_run_start_mask(other[reads]).cumsum(dtype=np.int32) - 1)[id_order],
        "ratings": ratings[reads][id_order],
        "routes": routes.astype(np.int32),
        "route_sizes": np.bincount(route_blocks, minlength=n_blocks),
        "served_ids": other[served[served_starts]],
        "served_blocks": other_block[served[served_starts]],
        "served_counts": np.diff(served_starts, append=len(served)),
        "served_slots": local_idx[served].astype(np.int32),
        "served_ratings": ratings[served],
    }
    layout = pa.table(
        {name: from_matrix(values[None]) for name, values in columns.items()}
    )
    return pa.table({"block": rows["block"][:1], "layout": [to_bytes(layout)]})


def unpack_block(row: pa.Table) -> pa.Table:
    """Deserialize a `BLOCK_SCHEMA` row for `solve_factors` and `build_messages`."""
    layout = from_bytes(row["layout"][0].as_py())
    return layout.append_column("block", row["block"])


def solve_factors(
    block: pa.Table, messages: pa.Table, rank: int, reg: float
) -> pa.Table:
    """Solve for a block's factors from its messages, returning `FACTOR_SCHEMA` rows in id order."""
    messages = messages.sort_by("sender")
    payloads = zip(messages["vectors"].to_pylist(), messages["rounded"].to_pylist())
    received = np.concatenate(
        [_decode_vectors(data, rank, rounded) for data, rounded in payloads]
    )
    ids = _values(block, "ids")
    counts = _values(block, "counts").copy()
    factors = np.empty((len(ids), rank), np.float32)

    def solve_rows(rows: np.ndarray, sums: np.ndarray) -> None:
        lhs = sums[..., :rank] + reg * counts[rows, None, None] * np.eye(rank)
        factors[rows] = np.linalg.solve(lhs, sums[..., rank:])[..., 0]

    for rows, sums in _normal_equations(block, "", received):
        solve_rows(rows, sums)
    rows, inverse = np.unique(
        ids.searchsorted(_values(messages, "ids")), return_inverse=True
    )
    sums = np.zeros((len(rows), rank, rank + 1))
    np.add.at(sums, inverse, _values(messages, "sums").reshape(-1, rank, rank + 1))
    np.add.at(counts, rows[inverse], _values(messages, "counts"))
    solve_rows(rows, sums)
    return pa.table({"id": ids, "n": counts, "factors": from_matrix(factors)})


def build_messages(block: pa.Table, factors: np.ndarray, rounded: bool) -> pa.Table:
    """Build `MESSAGE_SCHEMA` rows with the vectors and partial sums each opposite block needs."""
    sizes = _values(block, "route_sizes")
    targets = _values(block, "served_blocks")
    n_blocks, rank = len(sizes), factors.shape[1]
    routes = np.split(_values(block, "routes"), sizes.cumsum()[:-1])
    sums = np.empty((len(targets), rank, rank + 1))
    for rows, batch_sums in _normal_equations(block, "served_", factors):
        sums[rows] = batch_sums
    columns = {
        "block": np.arange(n_blocks, dtype=np.int32),
        "sender": pa.repeat(block["block"][0], n_blocks),
        "rounded": pa.repeat(rounded, n_blocks),
        "vectors": _encode_vectors(factors, routes, rounded),
        "ids": from_entries(targets, _values(block, "served_ids"), n_blocks),
        "counts": from_entries(targets, _values(block, "served_counts"), n_blocks),
        "sums": from_entries(targets.repeat(rank * (rank + 1)), sums.ravel(), n_blocks),
    }
    return pa.table(columns).take(np.union1d(np.flatnonzero(sizes), targets))


def _values(table: pa.Table, name: str) -> np.ndarray:
    return to_values(table[name])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _normal_equations(
    block: pa.Table, prefix: str, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices with their Gram matrices and right-hand sides, batched by rating count."""
    counts, slots, ratings = (
        _values(block, prefix + x) for x in ("counts", "slots", "ratings")
    )
    starts = counts.cumsum() - counts
    rank = vectors.shape[1]
    order = counts.argsort(kind="stable")[np.count_nonzero(counts == 0) :]
    for group in np.split(order, np.flatnonzero(_run_start_mask(counts[order])))[1:]:
        n = counts[group[0]]
        batch_size = max(_RATINGS_PER_BATCH // max(n, rank), 1)
        for rows in np.split(group, range(batch_size, len(group), batch_size)):
            sums = 0
            for offset in range(0, n, _RATINGS_PER_BATCH):
                idx = starts[rows, None] + np.arange(
                    offset, min(offset + _RATINGS_PER_BATCH, n)
                )
                columns = [vectors.take(slots[idx], axis=0), ratings[idx][..., None]]
                augmented = np.concatenate(columns, axis=2, dtype=np.float64)
                sums = sums + augmented[..., :rank].transpose(0, 2, 1) @ augmented
            yield rows, sums


def _encode_vectors(
    vectors: np.ndarray, routes: list[np.ndarray], rounded: bool
) -> list[bytes]:
    """Serialize each route's vectors, raw or quantized to 16 bits with one exponent per vector.

    Before quantization, vectors are rotated onto the principal axes, where most components are
    small and compress well. The error per component is at most 2^-15 times the vector's norm.
    """
    if not rounded:
        return [vectors[rows].tobytes() for rows in routes]
    vectors = vectors.astype(np.float64)
    axes = np.linalg.eigh(vectors.T @ vectors)[1].astype(np.float32)
    rotated = vectors @ axes
    exponents = np.frexp(np.abs(rotated).max(axis=1, keepdims=True))[1].clip(-128, 127)
    magnitudes = np.rint(
        np.abs(rotated) * np.ldexp(1.0, _QUANTIZATION_BITS - exponents)
    ).clip(max=2**_QUANTIZATION_BITS - 1)
    quantized = (magnitudes.astype("<u2") << 1) | (rotated < 0)
    encoded = np.hstack(
        [exponents.astype(np.int8).view(np.uint8), quantized.view(np.uint8)]
    )
    return [axes.tobytes() + _compress(encoded.take(rows, axis=0).T) for rows in routes]


def _compress(planes: np.ndarray) -> bytes:
    encoder = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    chunks = [
        encoder.compress(plane.tobytes()) + encoder.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return b"".join(chunks) + encoder.flush()


def _decode_vectors(data: bytes, rank: int, rounded: bool) -> np.ndarray:
    if not rounded:
        return np.frombuffer(data, np.float32).reshape(-1, rank)
    axes = np.frombuffer(data, np.float32, rank * rank).reshape(rank, rank)
    planes = np.frombuffer(zlib.decompress(data[axes.nbytes :]), np.uint8).reshape(
        2 * rank + 1, -1
    )
    quantized = planes[1::2] | (planes[2::2].astype(np.int32) << 8)
    scales = np.ldexp(
        1.0, planes[0].view(np.int8).astype(np.int32) - _QUANTIZATION_BITS
    )
    rotated = (quantized >> 1) * (1 - 2 * (quantized & 1)) * scales
    return (rotated.T @ axes.T).astype(np.float32)
