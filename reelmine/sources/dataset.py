"""Readers for datasets with one Parquet file or directory per table in `schemas.TABLE_SCHEMAS`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmine.plans.lineage import new_scratch_path
from reelmine.schemas import TABLE_SCHEMAS
from reelmine.sources.files import Location, require_paths

FILES_PER_BATCH = 1000


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files arriving in a directory."""
    require_paths(spark, path)
    if Location(spark, path).is_file():
        # The file stream source only accepts directories and globs, so wrap the name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class Dataset:
    """The named tables under `folder`, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return stream_parquet(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def text_files(self, name: str, keep_order: bool = False) -> str:
        """Export a table of archived lines to text files, and return the output directory.

        Each source file becomes a `file_name=...` partition, which `read_lines` uses as the file
        name. With `keep_order`, reading the files in name order gives the original line order.
        """
        lines = self.table(name)
        path = new_scratch_path(self.spark)
        partition_cols = ["stretch", "file_name"] if keep_order else ["file_name"]
        if keep_order:
            lines = _assign_line_chunks(lines).sortWithinPartitions(
                *partition_cols, "line_id"
            )
        lines.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
            path
        )
        return path


def _assign_line_chunks(lines: DataFrame) -> DataFrame:
    """Add `stretch`, a chunk ID for consecutive lines of one file. IDs sort in line order."""
    window_clause = "OVER (PARTITION BY range_no ORDER BY line_id)"
    return (
        lines.repartitionByRange("line_id")
        .selectExpr("*", "spark_partition_id() AS range_no")
        .selectExpr("*", f"NOT file_name <=> lag(file_name) {window_clause} AS opens")
        .selectExpr(
            "*",
            f"printf('r%09ds%012d', range_no, count_if(opens) {window_clause}) AS stretch",
        )
    )
