"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Location:
    """A file, directory or glob on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists or the glob has any matches."""
        return self._system.exists(self._path) or bool(
            self._system.globStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path}")

    def create_folder(self) -> None:
        """Create the directory, or raise `FileExistsError` if the path already exists."""
        if self._system.exists(self._path):
            raise FileExistsError(str(self._path))
        self._system.mkdirs(self._path)

    def create_folder_until_exit(self) -> None:
        """Create a temporary directory that is deleted when the JVM exits."""
        self.create_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def folder_for_block(self) -> Iterator[None]:
        """Create a temporary directory that is deleted when the context exits."""
        self.create_folder()
        try:
            yield
        finally:
            self._system.delete(self._path, True)


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` to a file system and path, for tasks that write custom formats."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast with `FileNotFoundError` on the first missing input path."""
    for path in paths:
        if not path or not Location(spark, path).exists():
            raise FileNotFoundError(f"input path does not exist: {path!r}")
