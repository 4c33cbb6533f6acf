"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import stored

DOCUMENTS = "doc_id bigint, text string"
# Column names the operators themselves use, for testing name collisions.
CLASHING_COLUMNS = (
    "score rank n row count kept spans n_words verdict host bucket _salt".split()
)
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CLASHING_COLUMNS})


def create_corpus(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra clashing columns that operators must tolerate."""
    return with_clashing_columns(stored(spark, rows, DOCUMENTS))


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
