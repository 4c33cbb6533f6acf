"""End-to-end CLI tests, from input tables on disk to committed output."""

import pytest

from reelmine.llm.cli import main
from reelmine.llm.warc.archive import Archive
from reelmine.sinks.versions import VersionedFolder


@pytest.mark.parametrize(
    "line, column",
    [
        ("chats conversations", "loss_spans"),
        ("redact documents", "text"),
        ("search embeddings embeddings 2", "score"),
        ("archive pages", "record_type"),
    ],
)
def test_command_commits_result(spark, data_root, tmp_path, line, column):
    command, *args = line.split()
    inputs = [
        arg if arg.isdigit() else f"{data_root}/sf0.001/{arg}.parquet" for arg in args
    ]
    main([command, *inputs, "--output", str(tmp_path)])
    version = VersionedFolder(spark, str(tmp_path)).require_latest()
    n_rows = (
        spark.read.parquet(f"{version.path}/result").select(column).dropna().count()
    )
    assert n_rows > 0
    if command == "archive":
        assert Archive(spark, f"{version.path}/archive").records().count() == n_rows
