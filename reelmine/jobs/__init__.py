"""End-to-end jobs that read text files and write reports.

Each job validates its arguments and paths up front, then commits all of its files atomically as a
new version of its output directory. A failed or interrupted run commits nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobOutput:
    """A run's committed output path and its main result, read back from that path."""

    path: str
    result: DataFrame
