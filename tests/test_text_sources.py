"""Test the text readers. All input lines are synthetic, and some are intentionally malformed."""

import gzip

import pytest

from reelmine.sources import text
from reelmine.sources.dataset import Dataset
from tests.awkward import write_dataset
from tests.support import assert_same_rows, collect_rows


def write_input_files(tmp_path, **files):
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    return str(tmp_path)


def test_read_interactions_keeps_duplicates_and_rejects_malformed_lines(
    spark, tmp_path
):
    path = write_input_files(
        tmp_path, a=["1::2::5::9", "1::2", "", "1;2"], b=[" 007 ::-1\r", "u7::2"]
    )
    result = text.read_interactions(spark, path)
    assert_same_rows(result.rows, [(1, 2), (1, 2), (7, -1)])
    assert_same_rows(result.rejected, [("a", ""), ("a", "1;2"), ("b", "u7::2")])


def test_read_users_preserves_raw_gender_values(spark, tmp_path):
    path = write_input_files(
        tmp_path, a=["1::M::20", "2::", "3::M\r", "4:: f ::1", "5", '6::"M"', "7:::M"]
    )
    expected = [(1, "M"), (2, ""), (3, "M\r"), (4, " f "), (6, '"M"'), (7, ":M")]
    assert_same_rows(text.read_users(spark, path).rows, expected)


def test_headers_are_optional_and_skipped_at_any_position(spark, tmp_path):
    header = "userId,movieId,rating"
    path = write_input_files(
        tmp_path, a=[header, "1,2,0", header, "-1,2,3"], b=["1,3,7.5,x", "1,4,NaN"]
    )
    ratings = text.read_ratings(spark, path)
    assert_same_rows(ratings.rows, [(1, 2, 0.0), (1, 3, 7.5)])
    assert_same_rows(ratings.rejected, [("a", "-1,2,3"), ("b", "1,4,NaN")])
    assert_same_rows(text.read_test_pairs(spark, path).rows, [(1, 2), (1, 3), (1, 4)])


def test_points_are_numbered_by_file_name_and_across_file_splits(spark, tmp_path):
    lines = [f"{i},0, label {i % 3}\r" if i % 7 else "x0,x1,label" for i in range(3000)]
    path = write_input_files(tmp_path, a=lines[:10], b=lines[10:2900], c=lines[2900:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        points = sorted(collect_rows(text.read_points(spark, path, dims=2).rows))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    valid_indices = [i for i in range(3000) if i % 7]
    assert points == [
        (point_id, [i, 0], f"label {i % 3}") for point_id, i in enumerate(valid_indices)
    ]


def test_reads_globs_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.dat.gz").write_bytes(gzip.compress(b"1::2\n"))
    (tmp_path / "notes.txt").write_text("3::4\n")
    assert_same_rows(text.read_interactions(spark, f"{tmp_path}/*.gz").rows, [(1, 2)])


@pytest.mark.parametrize(
    "reader", [text.read_interactions, text.read_ratings, text.read_points]
)
def test_missing_path_fails_fast(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="absent"):
        reader(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("keep_order", [False, True])
def test_archived_lines_preserve_file_names_and_order(spark, tmp_path, keep_order):
    lines = [
        (1, "z 1.csv", "1,a"),
        (2, "a/b.csv", "2,a"),
        (3, "z 1.csv", "3,a"),
        (4, "a/b.csv", "x"),
    ]
    dataset = Dataset(
        spark, str(write_dataset(tmp_path, {"specimen_lines": lines[::-1]}))
    )
    result = text.read_points(
        spark, dataset.text_files("specimen_lines", keep_order), dims=1
    )
    assert_same_rows(result.rejected, [("a/b.csv", "x")])
    if keep_order:
        assert_same_rows(result.rows, [(i, [i + 1.0], "a") for i in range(3)])
