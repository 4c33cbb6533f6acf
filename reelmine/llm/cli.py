"""Run corpus operators on Parquet tables and commit each result as a new output version."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmine.llm.chat.formatting import format_chats, transcripts_to_events
from reelmine.llm.decontamination import measure_contamination
from reelmine.llm.near_dedup.groups import near_duplicates
from reelmine.llm.secret_scan import SecretScanner
from reelmine.llm.substring_dedup.repeats import remove_repeats
from reelmine.llm.tokenization.tokenizer import Tokenizer
from reelmine.llm.toxicity.classifier import ToxicityModel
from reelmine.llm.url_filter import classify_urls
from reelmine.llm.vector_search import quantize, top_inner_products
from reelmine.llm.warc.archive import Archive
from reelmine.plans.lineage import scratch_scope
from reelmine.session import get_session
from reelmine.sinks.versions import VersionedFolder


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity classifier on the labeled documents, then score all documents."""
    return ToxicityModel.fit(documents, labels).judge(documents)


def chats(log: DataFrame) -> DataFrame:
    """Render a chat event log or transcript table as training text with loss masks."""
    return format_chats(log if "kind" in log.columns else transcripts_to_events(log))


def substrings(documents: DataFrame) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier in the corpus."""
    return remove_repeats(documents)


def archive(pages: DataFrame, *, output: str) -> DataFrame:
    """Write the pages as WARC bundles, then read them back to build an inventory."""
    return Archive.write(pages, f"{output}/archive").inventory()


def tokenize(documents: DataFrame, model: str) -> DataFrame:
    """Encode the documents with a SentencePiece model file."""
    return Tokenizer(model).tokenize(documents)


def redact(documents: DataFrame) -> DataFrame:
    """Redact secrets in the documents."""
    return documents.withColumn(
        "text", SecretScanner.primed_on(documents).redact(col("text"))
    )


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure word-level benchmark contamination in each document."""
    return measure_contamination(documents, benchmark)


def search(queries: DataFrame, embeddings: DataFrame, k: int) -> DataFrame:
    """Find the top k embeddings for each query by inner product."""
    return top_inner_products(quantize(queries), quantize(embeddings), k)


def duplicates(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents."""
    return near_duplicates(documents)


def urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block each page using a rule table and further rules mined from its decisions."""
    return classify_urls(pages, rules)


COMMANDS = [
    toxicity,
    chats,
    substrings,
    archive,
    tokenize,
    redact,
    leaks,
    search,
    duplicates,
    urls,
]


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser from the command signatures. DataFrame parameters are given as paths."""
    parser = argparse.ArgumentParser(prog="python -m reelmine.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", required=True, help="the folder that gets a new version"
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.kind != parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    name, type=int if parameter.annotation is int else str
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, write `result` to a new output version, and print the version's path."""
    args = vars(_build_parser().parse_args(argv))
    spark = get_session()
    kwargs = {
        name: (
            spark.read.parquet(args[name])
            if parameter.annotation is DataFrame
            else args[name]
        )
        for name, parameter in inspect.signature(args["command"]).parameters.items()
    }
    with scratch_scope(spark), VersionedFolder(
        spark, args["output"]
    ).new_version() as version:
        if "output" in kwargs:
            kwargs["output"] = version.path
        args["command"](**kwargs).write.parquet(f"{version.path}/result")
    print(version.path)
