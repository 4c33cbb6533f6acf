"""Command-line interface for the four end-to-end jobs and the built-in analyses."""

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import SparkSession

from reelmine.jobs import JobOutput
from reelmine.jobs.analyses import discover_analyses, run_analysis
from reelmine.jobs.clustering import run_clustering
from reelmine.jobs.frequent_sets import run_frequent_sets
from reelmine.jobs.predictions import run_als, run_item_cf
from reelmine.operators.itemsets.baskets import CASES, RelativeSupport
from reelmine.operators.recommend.als import AlsSettings
from reelmine.operators.recommend.item_cf import NEIGHBORS
from reelmine.operators.recommend.similarity import MIN_SIMILARITY
from reelmine.schemas import POINT_DIMS
from reelmine.session import get_session
from reelmine.sinks.reports import MISASSIGNED_TOTAL_PREFIX


def positive_integer(text: str) -> int:
    """Parse an integer argument that must be at least 1."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def support(text: str) -> int | RelativeSupport:
    """Parse a support threshold given as a basket count (1200) or a percentage (2.5%)."""
    return (
        RelativeSupport(Fraction(text[:-1]))
        if text.endswith("%")
        else positive_integer(text)
    )


def _run_frequent_sets_command(
    spark: SparkSession, args: argparse.Namespace
) -> JobOutput:
    job_output = run_frequent_sets(
        spark, args.case, args.ratings, args.users, args.support, args.output
    )
    for size, n_itemsets in (
        job_output.result.groupBy("size").count().orderBy("size").collect()
    ):
        print(f"Sets of size {size}: {n_itemsets}")
    return job_output


def _run_item_cf_command(spark: SparkSession, args: argparse.Namespace) -> JobOutput:
    job_output = run_item_cf(
        spark, args.ratings, args.test, args.output, args.neighbors, args.min_sim
    )
    _print_accuracy(spark, job_output)
    return job_output


def _run_als_command(spark: SparkSession, args: argparse.Namespace) -> JobOutput:
    settings = AlsSettings(args.rank, args.iterations, args.reg, args.seed)
    job_output = run_als(spark, args.ratings, args.test, args.output, settings)
    _print_accuracy(spark, job_output)
    return job_output


def _run_cluster_command(spark: SparkSession, args: argparse.Namespace) -> JobOutput:
    job_output = run_clustering(spark, args.points, args.k, args.output, args.dims)
    print(
        f"{MISASSIGNED_TOTAL_PREFIX}{job_output.result.filter('misassigned').count()}"
    )
    return job_output


def _run_analyse_command(spark: SparkSession, args: argparse.Namespace) -> JobOutput:
    job_output = run_analysis(spark, args.name, args.data, args.output)
    job_output.result.show()
    return job_output


def _print_accuracy(spark: SparkSession, job_output: JobOutput) -> None:
    for (line,) in spark.read.text(f"{job_output.path}/accuracy").collect():
        print(line)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="reelmine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", required=True, help="folder that gets a new version per run"
        )
        subparser.set_defaults(run=handler)
        return subparser

    itemsets_parser = add_command(
        "frequent-sets",
        _run_frequent_sets_command,
        "report frequent movie sets or user groups",
    )
    itemsets_parser.add_argument(
        "case", type=int, choices=list(CASES), help="1: movie sets; 2: user groups"
    )
    itemsets_parser.add_argument("ratings", help="files of user::movie lines")
    itemsets_parser.add_argument("users", help="files of user::gender lines")
    itemsets_parser.add_argument(
        "support", type=support, help="a number of baskets, or a share like 5%%"
    )

    item_cf_parser = add_command(
        "item-cf", _run_item_cf_command, "predict ratings by item-based filtering"
    )
    als_parser = add_command(
        "als", _run_als_command, "predict ratings by matrix factorisation"
    )
    for subparser in (item_cf_parser, als_parser):
        subparser.add_argument("ratings", help="CSV files of user,movie,rating")
        subparser.add_argument(
            "test", help="CSV files of the user,movie pairs to hold out and predict"
        )
    item_cf_parser.add_argument("--neighbors", type=positive_integer, default=NEIGHBORS)
    item_cf_parser.add_argument("--min-sim", type=float, default=MIN_SIMILARITY)
    als_parser.add_argument("--rank", type=positive_integer, default=AlsSettings.rank)
    als_parser.add_argument(
        "--iterations", type=positive_integer, default=AlsSettings.iterations
    )
    als_parser.add_argument("--reg", type=float, default=AlsSettings.reg)
    als_parser.add_argument("--seed", type=int, default=AlsSettings.seed)

    cluster_parser = add_command(
        "cluster",
        _run_cluster_command,
        "cluster labelled points bottom-up and score them",
    )
    cluster_parser.add_argument(
        "points", help="files of comma-separated numbers followed by a label"
    )
    cluster_parser.add_argument(
        "k", type=positive_integer, help="the number of clusters"
    )
    cluster_parser.add_argument("--dims", type=positive_integer, default=POINT_DIMS)

    analyse_parser = add_command(
        "analyse",
        _run_analyse_command,
        "run a ready-made analysis of a folder of tables",
    )
    analyse_parser.add_argument(
        "name", choices=discover_analyses(), metavar="name", help="one of those below"
    )
    analyse_parser.add_argument("data", help="the folder of Parquet tables")
    analyse_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    analyse_parser.epilog = "\n".join(
        f"{name}\n    {analysis.__doc__}"
        for name, analysis in discover_analyses().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then print its summary and committed output path."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_output = args.run(get_session(), args)
    except (FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))
    print(f"Output: {job_output.path}")
