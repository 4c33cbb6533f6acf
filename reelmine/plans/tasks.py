"""Helpers to run independent Spark jobs concurrently and union their results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 6


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Apply `func` to each argument concurrently, so independent Spark jobs can use idle cores."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
