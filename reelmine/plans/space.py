"""Range partitioning of vectors into tiles of roughly equal size, regardless of local density."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelmine.kernels.arrow import to_matrix

_SAMPLES_PER_TILE = 64
_MIN_SAMPLES_PER_TILE = 16
# Maximum number of vectors collected to compute tile boundaries. Beyond this, tiles grow instead.
_MAX_SAMPLE = 1_000_000


@dataclass(frozen=True)
class TileSample:
    """Sampled vectors used only to choose tile boundaries, with `per_tile` samples per tile."""

    ids: np.ndarray
    vectors: np.ndarray
    per_tile: int

    @classmethod
    def draw(cls, vectors: DataFrame, n_vectors: int, tile_size: int) -> "TileSample":
        """Sample from `n_vectors` (id, vector) rows, for tiles of up to about `tile_size` rows."""
        fraction = min(
            1.0, _SAMPLES_PER_TILE / min(tile_size, n_vectors), _MAX_SAMPLE / n_vectors
        )
        ids, sampled = vectors.sample(fraction, seed=0).toArrow().columns
        per_tile = max(
            round(tile_size * fraction), min(tile_size, _MIN_SAMPLES_PER_TILE)
        )
        return cls(ids.to_numpy(), to_matrix(sampled), per_tile)
