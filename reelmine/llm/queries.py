"""Predefined queries that run the operators on a corpus folder, called as `query(spark, folder)`.

Each reads some of the folder's Parquet tables: documents, labels, benchmark, pages and embeddings.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from reelmine.llm.chat.formatting import audit_chats, format_chats
from reelmine.llm.decontamination import measure_contamination
from reelmine.llm.near_dedup.groups import near_duplicates
from reelmine.llm.secret_scan import BASE_PATTERNS, NOVEL, SecretScanner
from reelmine.llm.substring_dedup.repeats import remove_repeats
from reelmine.llm.tokenization.tokenizer import Tokenizer
from reelmine.llm.toxicity.classifier import ToxicityModel
from reelmine.llm.url_filter import classify_urls
from reelmine.llm.vector_search import quantize, top_inner_products
from reelmine.llm.warc.archive import Archive
from reelmine.plans.lineage import materialize, new_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"

# Explicit URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Selects the 20% of documents held out to evaluate the toxicity model.
_HELD_OUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(f"NOT {_HELD_OUT_PREDICATE}")


def load_tokenizer(model_path: str | None = None) -> Tokenizer:
    """Load the tokenizer from `model_path`, defaulting to `TOKENIZER_FILE` in $TOKENIZER_DIR."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Tokenizer(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    predictions = ToxicityModel.fit(docs, training_labels(spark, folder)).judge(docs)
    return predictions.selectExpr(
        "doc_id", f"{_HELD_OUT_PREDICATE} AS held_out", "score", "predicted"
    )


def formatted_chat_audit(events: DataFrame) -> DataFrame:
    """Format and materialize a chat log, then compute a digest of each stored conversation."""
    return audit_chats(materialize(format_chats(events)))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to `output` (default: a scratch folder) and read back the inventory."""
    pages = read_table(spark, folder, "pages")
    return Archive.write(pages, output or new_scratch_path(spark)).inventory()


def document_tokens(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return load_tokenizer(model_path).tokenize(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_spans = F.filter("spans", lambda span: span["kind"] != NOVEL)
    scanned = SecretScanner.primed_on(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(NOVEL),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that match the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(array_sort(cast(item_ids AS array<string>)), ',')"
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allow or block using `URL_RULES` and rules mined from their verdicts."""
    columns = list(map(list, zip(*URL_RULES)))
    rules = spark.createDataFrame(pa.table(columns, ["host", "path", "verdict"]))
    classified = classify_urls(read_table(spark, folder, "pages"), rules)
    return classified.withColumn("mined_tokens", array_join("mined_tokens", " "))
