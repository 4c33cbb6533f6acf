import pyarrow.parquet as pq
import pytest

from reelmine.session import using_settings
from reelmine.sinks import reports
from reelmine.sinks.versions import Table, VersionedFolder
from reelmine.sources.files import Location
from tests.support import (
    assert_same_rows,
    stopping_at,
    stored,
    read_part_files,
    watching,
)

KEYED_SCHEMA = "key bigint, value string"
ORDERED_SCHEMA = "itemset string, size int, position bigint"


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_SCHEMA)
    assert table.read().isEmpty()
    table.replace(stored(spark, [(1, "old")], KEYED_SCHEMA))
    new_df = stored(spark, [(2, "new")], KEYED_SCHEMA)
    with stopping_at(Location, "create_text"):
        table.replace(new_df)
    assert_same_rows(table.read(), [(1, "old")])
    table.replace(new_df)
    table.add(new_df)
    assert_same_rows(table.read(), [(2, "new")] * 2)


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "ADDITIONS_BEFORE_REWRITE", 3)
    table = Table(spark, str(tmp_path), KEYED_SCHEMA, key=["key"])
    expected = {}
    for step in range(6):
        rows = {step // 2: f"first {step}", 10 + step % 3: f"second {step}"}
        table.add(stored(spark, rows.items(), KEYED_SCHEMA))
        expected |= rows
        assert_same_rows(table.read(), expected.items())
    assert len(table.latest().notes["earlier"]) <= 3


def test_append_cost_does_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Table, "ADDITIONS_BEFORE_REWRITE", 8)
    table = Table(spark, str(tmp_path), "id bigint")
    seen_files = set()
    with watching(Location, "read_text") as marker_reads, watching(
        Location, "child_names"
    ) as listings:
        for batch in range(50):
            table.add(spark.range(batch, batch + 1, numPartitions=1), batch=batch)
            new_files = set(tmp_path.glob("*/*.parquet")) - seen_files
            seen_files |= new_files
            assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 9
        df = table.read()
    assert len(marker_reads) <= 50 and len(listings) <= 3 and len(df.inputFiles()) <= 8
    assert_same_rows(df, [(batch,) for batch in range(50)])
    assert Table(spark, str(tmp_path), "id bigint").latest().notes["batch"] == 49


def test_versioned_folder_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.require_latest()
    with folder.new_version(answer=42):
        assert folder.latest() is None
    assert folder.latest().notes == {"answer": 42}
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("sets_per_piece", ["1", "2", "100"])
def test_itemset_report_layout_is_independent_of_batch_size(
    spark, tmp_path, sets_per_piece
):
    itemsets = [
        ("(9,110)", 2, 2),
        ("(110)", 1, 3),
        ("(9)", 1, 1),
        ("(9,20)", 2, 1),
        ("(20)", 1, 2),
    ]
    report_dir = tmp_path / "a réport"
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": sets_per_piece}
    ):
        reports.write_itemset_report(
            stored(spark, itemsets, ORDERED_SCHEMA), str(report_dir)
        )
    contents = [file.read_text() for file in sorted(report_dir.iterdir())]
    assert contents == ["(9),(20),(110)\n", "(9,20),(9,110)\n"]


def test_predictions_round_trip_losslessly_in_sorted_order(spark, at_scale, tmp_path):
    rows = [
        (i // 3 - 20, 2**40 - i % 3, None if i == 5 else 1e-5 * i / 7)
        for i in range(900)
    ]
    predictions = stored(
        spark, rows, "user_id bigint, movie_id bigint, prediction double"
    )
    reports.write_predictions(predictions, f"{tmp_path}/csv")
    assert read_part_files(tmp_path / "csv").count("UserID,MovieID,Pred_rating\n") > 1
    actual = (
        reports.read_predictions(spark, f"{tmp_path}/csv").orderBy("position").collect()
    )
    assert actual == [(*row, i + 1) for i, row in enumerate(sorted(rows))]


def test_cluster_report_keeps_clusters_that_share_a_name(spark, tmp_path):
    rows = [(10, 1, [1, 0.5], "b"), (10, 2, [2, 1e-4], "a"), (9, 3, [3, 0], "a")]
    schema = "cluster_id bigint, point_id bigint, features array<double>, label string"
    members = stored(spark, [*rows, (9, 4, [4, 0], None)], schema)
    reports.write_lines(
        reports.format_cluster_report_lines(members), f"{tmp_path}/report"
    )
    assert read_part_files(tmp_path / "report").splitlines() == [
        "Cluster: a",
        "[3.0, 0.0, a]",
        "Number of points in this cluster:1",
        "",
        "Cluster: a",
        "[2.0, 0.0001, a]",
        "[1.0, 0.5, b]",
        "Number of points in this cluster:2",
        "",
        "Number of points wrongly assigned:1",
    ]
