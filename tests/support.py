"""Helpers for building inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.operators import nearest
from reelmine.operators.clustering import agglomerate, waves
from reelmine.operators.itemsets import mining, overlap
from reelmine.operators.recommend import als, als_blocks, similarity
from reelmine.plans import pairs, skew
from reelmine.plans.lineage import materialize
from reelmine.schemas import TABLE_SCHEMAS

RATINGS = "user_id bigint, movie_id bigint, rating double"
PAIRS = "user_id bigint, movie_id bigint"

_REDUCED_LIMITS = [
    (skew, "ROWS_PER_SALT", 20),
    (skew, "TABLE_ROWS_PER_BLOCK", 10),
    (skew, "SAMPLED_SHARE", 0.5),
    (pairs, "BLOCK_ROWS", 8),
    (mining, "TASK_ENTRIES", 25),
    (mining, "FEW_ITEMS", 6),
    (overlap, "CROWDED_BASKET", 4),
    (similarity, "BUSY_USER", 5),
    (similarity, "HIT_MOVIE", 8),
    (als, "_MAX_RATINGS_PER_BLOCK", 400),
    (als_blocks, "POPULAR_MOVIE", 8),
    (nearest, "TILE_SIZE", 40),
    (agglomerate, "TASK_CLUSTERS", 60),
    (waves, "TILE_SIZE", 25),
]
_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
}


@contextmanager
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so small inputs trigger salting, tiling and range partitioning."""
    with pytest.MonkeyPatch.context() as patch:
        for module, name, value in _REDUCED_LIMITS:
            patch.setattr(module, name, value)
        for name, value in _FORCE_SHUFFLE_CONF.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in _FORCE_SHUFFLE_CONF:
                spark.conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure on the given call (1-based) to a function and assert the block raises it."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


@contextmanager
def watching(owner: object, name: str) -> Iterator[list]:
    """Spy on a function, yielding a list that records the return value of each call."""
    original, results = getattr(owner, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield results


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def stored(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return materialize(
        spark.createDataFrame(to_arrow_table(rows, schema), schema).coalesce(2)
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET threads = 2; SET temp_directory = ''")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        # Allow for rounding ties, which may go either way at the ninth decimal place.
        return (
            math.isclose(left, right, abs_tol=1.5e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result matches the expected rows, ignoring row order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ][:3] == []
    assert len(actual_rows) == len(expected_rows)


def read_part_files(output_dir: str | Path) -> str:
    """Return the contents of a report's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    started_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += map(jvm_sc.statusStore().lastStageAttempt, started_stage_ids)


def sum_shuffle_write_records(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def sum_shuffle_write_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the shuffle files on disk for a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    listings = (
        names
        for local_dir in disk_manager.localDirsString()
        for _, _, names in os.walk(local_dir)
    )
    return {name for names in listings for name in names if name.startswith("shuffle_")}
