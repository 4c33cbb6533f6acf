"""Streaming aggregation of points into grid micro-clusters."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.clustering.clusters import summary, filter_valid_points
from reelmine.operators.clustering.micro import grid_cell
from reelmine.schemas import POINT_DIMS
from reelmine.streaming.job import StreamJob


class GridSummaries(StreamJob):
    """Maintains one summary per occupied grid cell, so state scales with cells, not points."""

    def __init__(self, spark: SparkSession, path: str, dims: int = POINT_DIMS):
        super().__init__(spark, path)
        self._dims = dims
        self._cells = self.table(
            "cells",
            "cell array<bigint>, cluster_id bigint, n bigint, sums array<double>",
            ["cell"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        points = filter_valid_points(stream, self._dims)
        return points.groupBy(grid_cell(self._dims)).agg(*summary(self._dims))

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._cells.add(batch)

    def result(self) -> DataFrame:
        """Return (cell, cluster_id, n, sums), which can be passed directly to `agglomerate`."""
        return self._cells.read()
