"""End-to-end tests that run the jobs through the CLI on synthetic input files."""

from pathlib import Path

import pytest

from reelmine import cli
from reelmine.jobs import frequent_sets
from reelmine.jobs.clustering import run_clustering
from reelmine.jobs.predictions import run_als, run_item_cf
from reelmine.sinks.versions import VersionedFolder
from tests.awkward import write_dataset
from tests.support import assert_same_rows, stopping_at, read_part_files

FILES = {
    "ratings.dat": (
        "1::10::5\n1::9::4\n2::10::3\n2::9::3\n3::10::1\n3::7::1\n4::10::1\n4::7::2\nx::y"
    ),
    "users.dat": "1::M::20\n2::M::30\n3::F::40\n4::F::50",
    "ratings.csv": "userId,movieId,rating\n1,10,5\n1,20,4\n2,10,3\n2,20,2\n3,10,2\n3,20,3\n3,x,1",
    "test.csv": "userId,movieId\n12,10\n3,10\n3,10",
    "points.data": "0,0,0,0,b\n\n0,0,0,1,a\n9,9,9,9,c\n0,0,1,1.5,b",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its committed output directory."""
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)

    def run_command(line):
        args = [str(tmp_path / arg) if "." in arg[1:] else arg for arg in line.split()]
        cli.main([*args, "--output", f"{tmp_path}/out"])
        return Path(VersionedFolder(spark, f"{tmp_path}/out").latest().path)

    return run_command


@pytest.mark.parametrize(
    "case, support, name, report",
    [
        (1, "2", "case1_2", "(9),(10)\n(9,10)\n"),
        (2, "60%", "case2_2", "(3),(4)\n(3,4)\n"),
        (1, "3", "case1_3", ""),
    ],
)
def test_frequent_sets(spark, run, case, support, name, report):
    output = run(f"frequent-sets {case} ratings.dat users.dat {support}")
    assert (output / name).is_dir() and read_part_files(output / name) == report
    assert_same_rows(
        spark.read.parquet(f"{output}/skipped_ratings"), [("ratings.dat", "x::y")]
    )


def test_rerun_after_failure_commits_one_complete_output(spark, run, tmp_path):
    with stopping_at(frequent_sets, "write_itemset_report"):
        run("frequent-sets 1 ratings.dat users.dat 2")
    output = run("frequent-sets 1 ratings.dat users.dat 2")
    assert len(list(VersionedFolder(spark, f"{tmp_path}/out").committed())) == 1
    assert read_part_files(output / "case1_2") == "(9),(10)\n(9,10)\n"


def test_item_cf(run, capsys):
    output = run("item-cf ratings.csv test.csv")
    header, *rows = read_part_files(output / "predictions").splitlines()
    assert header == "UserID,MovieID,Pred_rating"
    fields = [float(field) for row in rows for field in row.split(",")]
    assert fields == pytest.approx([3, 10, 4, 12, 10, 4])
    report = [
        ">=0 and <1: 0",
        ">=1 and <2: 0",
        ">=2 and <3: 1",
        ">=3 and <4: 0",
        ">=4: 0",
    ]
    report += ["MSE = 4.0", "RMSE = 2.0", "Scored pairs = 1"]
    assert capsys.readouterr().out.splitlines() == [*report, f"Output: {output}"]


def test_als_drops_cold_start_users(run):
    output = run("als ratings.csv test.csv --rank 2 --iterations 3")
    _, row = read_part_files(output / "predictions").splitlines()
    assert row.startswith("3,10,")
    assert read_part_files(output / "accuracy").endswith("Scored pairs = 1\n")


def test_clustering(run):
    assert read_part_files(run("cluster points.data 2") / "report").splitlines() == [
        "Cluster: b",
        "[0.0, 0.0, 0.0, 1.0, a]",
        "[0.0, 0.0, 0.0, 0.0, b]",
        "[0.0, 0.0, 1.0, 1.5, b]",
        "Number of points in this cluster:3",
        "",
        "Cluster: c",
        "[9.0, 9.0, 9.0, 9.0, c]",
        "Number of points in this cluster:1",
        "",
        "Number of points wrongly assigned:1",
    ]


def test_analyse_runs_query_by_name(spark, run, tmp_path):
    (tmp_path / "tables.d").mkdir()
    write_dataset(tmp_path / "tables.d", {"ratings": [(1, 2, 3.0, None)]})
    output = run("analyse upsert_ratings tables.d")
    assert_same_rows(
        spark.read.parquet(f"{output}/result"), [(1, 2, 3.0, None, "kept")]
    )
    assert (tmp_path / "out" / "upsert_ratings").is_dir()


def test_analyse_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["analyse", "--help"])
    assert "with 3% support and 60% confidence" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "frequent-sets 3 ratings.dat users.dat 2",
        "frequent-sets 1 ratings.dat users.dat 0",
        "frequent-sets 1 ratings.dat absent.dat 2",
        "item-cf absent.csv test.csv",
        "als ratings.csv test.csv --reg 0",
        "cluster points.data 0",
        "cluster absent.data 3",
        "analyse bias_model absent.d",
    ],
)
def test_invalid_cli_arguments_fail_fast(run, tmp_path, line):
    with pytest.raises(SystemExit):
        run(line)
    assert not (tmp_path / "out").exists()


def test_job_functions_validate_arguments(spark, tmp_path):
    input_path = str(tmp_path)
    output_path = f"{tmp_path}/out"
    with pytest.raises(ValueError, match="case"):
        frequent_sets.run_frequent_sets(
            spark, 3, input_path, input_path, 2, output_path
        )
    with pytest.raises(ValueError, match="neighbors"):
        run_item_cf(spark, input_path, input_path, output_path, neighbors=0)
    with pytest.raises(FileNotFoundError):
        run_als(spark, input_path, "", output_path)
    with pytest.raises(ValueError, match="at least 1"):
        run_clustering(spark, input_path, 0, output_path)
    assert not list(tmp_path.iterdir())
