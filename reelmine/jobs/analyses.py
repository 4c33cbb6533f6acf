"""Run a built-in analysis by name and write its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import JobOutput
from reelmine.plans.lineage import scratch_scope
from reelmine.queries import (
    baseline,
    clustering,
    factors,
    itemsets,
    loading,
    neighbors,
    ratings,
    streams,
)
from reelmine.sinks.versions import VersionedFolder, write_table
from reelmine.sources.files import require_paths

_MODULES = [
    loading,
    ratings,
    itemsets,
    baseline,
    neighbors,
    factors,
    clustering,
    streams,
]


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> JobOutput:
    """Run the named analysis and write the `result` table.

    Artifacts saved by the analysis itself, such as models or checkpoints, go to `<output>/<name>`
    so the next run can resume from them.
    """
    if name not in discover_analyses():
        raise ValueError(f"no analysis is named {name!r}")
    require_paths(spark, data_dir)
    analysis = discover_analyses()[name]
    accepts_output = "output" in inspect.signature(analysis).parameters
    kwargs = {"output": f"{output}/{name}"} if accepts_output else {}
    with scratch_scope(spark), VersionedFolder(spark, output).new_version() as version:
        result = write_table(
            analysis(spark, data_dir, **kwargs), f"{version.path}/result"
        )
    return JobOutput(version.path, result)
