"""Test the storage and shuffle volume of exact vector search on synthetic vectors."""

import numpy as np

from reelmine.kernels.metrics import NegativeDot, SquaredDistance
from reelmine.operators import nearest
from tests.support import (
    PAIRS,
    assert_same_rows,
    sum_shuffle_write_records,
    stages_run,
    stored,
)

VECTORS = "id bigint, vector array<double>"


def test_search_does_not_materialize_vector_copies(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_SIZE", 1000)
    points = np.random.default_rng(0).normal(size=(1500, 20)).repeat(2, axis=0)
    points[::2] += 1e-4
    vectors = stored(spark, enumerate(points.tolist()), VECTORS)
    with stages_run(spark) as stages:
        result = nearest.nearest(vectors, vectors, 1, SquaredDistance(), skip_self=True)
        assert_same_rows(
            result.select("query_id", "id"), [(i, i ^ 1) for i in range(3000)]
        )
    assert sum(stage.outputBytes() for stage in stages) < points.nbytes


def test_exclusions_in_pruned_tiles_are_not_shuffled(spark, at_scale):
    vectors = stored(spark, [(i, [i / 4]) for i in range(1000)], VECTORS)
    queries = stored(spark, [(i, [0.1 + i]) for i in range(50)], VECTORS)
    excluded = stored(
        spark, [(i, j) for i in range(50) for j in [*range(600), 999]], PAIRS
    )
    with stages_run(spark) as stages:
        result = nearest.nearest(queries, vectors, 1, NegativeDot(), excluded)
        assert_same_rows(result, [(i, 1, 998, -(0.1 + i) * 998 / 4) for i in range(50)])
    assert sum_shuffle_write_records(stages) < 50 * 600 / 2
