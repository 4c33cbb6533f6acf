"""Corpus preprocessing pipeline: filter toxic, near-duplicate and benchmark-contaminated documents,
redact secrets, and tokenize the rest for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. Every stage except
the last preserves the columns of `docs`, including any beyond `doc_id` and `text`, and returns no
rows for empty input. Null, empty and very long texts go through the same checks as any other text
and count as clean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelmine.llm.decontamination import drop_contaminated
from reelmine.llm.near_dedup.groups import drop_near_duplicates
from reelmine.llm.queries import load_tokenizer, read_table, training_labels
from reelmine.llm.secret_scan import SecretScanner
from reelmine.llm.toxicity.classifier import ToxicityModel
from reelmine.plans.lineage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and drop the rows whose text it flags."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Also drop null IDs and duplicate rows."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Also drop null IDs and duplicate rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and update `n_chars` where the text changed."""
    redacted = SecretScanner.primed_on(docs).redact(col("text"))
    column_updates = {"text": redacted}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(redacted != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumns(column_updates)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a round-trip decoding check for each row."""
    return load_tokenizer().tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
