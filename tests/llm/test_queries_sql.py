"""Tests that compare the corpus queries with their reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from reelmine.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_rows

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    connection.execute("SET threads = 2; SET temp_directory = ''")
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    result = query(spark, str(data_dir))
    assert len(expected) and result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
