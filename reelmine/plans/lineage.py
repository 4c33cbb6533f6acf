"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration, is written as Parquet.
This truncates its lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from reelmine.session import using_settings
from reelmine.sources.files import Location

# Shuffle files are no longer needed once their result is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Zstandard compresses ids and floats much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_scratch_folders: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelmine-"))
    return checkpoint_dir or sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory that is not cleaned up automatically."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on JVM exit."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_folders:
            scratch_dir = new_persistent_path(spark, "reelmine-scratch")
            Location(spark, scratch_dir).create_folder_until_exit()
            _scratch_folders[app_id] = scratch_dir
    return f"{_scope_folder.get() or _scratch_folders[app_id]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. They must not be read afterwards."""
    scope_dir = new_scratch_path(spark)
    with Location(spark, scope_dir).folder_for_block():
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet path and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and evaluate the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(df.observe(observation, *metric_cols))
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized, metrics["rows"]


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `run_steps` and clean up its intermediate files.

    Shuffle files are deleted as each step's table is written, and the intermediate tables are
    deleted once the final result is written.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark), using_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df = run_steps()
        df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(df: DataFrame) -> str:
    """Return a digest that lets a resumed run verify its input. Rows must be distinct."""
    n_rows, digest = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{n_rows} rows hashing to {digest}"
