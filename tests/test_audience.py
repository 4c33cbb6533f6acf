import pandas as pd

from reelmine.operators.audience import estimate_audience, yearly_summaries
from reelmine.queries.ratings import approx_movie_audience
from reelmine.queries.ratings_sql import HAS_VALID_IDS, UTC_TIME
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import collect_rows, run_sql

EXACT_AUDIENCES_SQL = f"""
SELECT movie_id, coalesce(year, 'all') AS period, count(*) AS n_rows,
       count(DISTINCT user_id) AS truth
FROM (SELECT *, strftime({UTC_TIME}, '%Y') AS year FROM ratings)
WHERE {HAS_VALID_IDS} AND rated_at IS NOT NULL GROUP BY movie_id, ROLLUP (year)
"""


def test_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark, data_root, tmp_path
):
    for data_dir in (
        data_root / "sf0.01",
        write_dataset(tmp_path, generate_edge_case_tables()),
    ):
        estimates_pdf = approx_movie_audience(spark, str(data_dir)).toPandas()
        joined_pdf = pd.merge(
            estimates_pdf,
            run_sql(EXACT_AUDIENCES_SQL, data_dir).to_pandas(),
            how="outer",
        )
        assert len(joined_pdf) == len(estimates_pdf)
        assert (
            (joined_pdf.audience - joined_pdf.truth).abs() <= 0.05 * joined_pdf.truth
        ).all()


def test_overall_audience_deduplicates_users_across_years(spark):
    ratings_df = spark.range(300_000).selectExpr(
        "id % 100000 AS user_id",
        "7L AS movie_id",
        "make_timestamp(2021 + int(id / 100000), 6, 1, 0, 0, 0) AS rated_at",
    )
    audiences = {
        row[1]: row[3]
        for row in collect_rows(estimate_audience(yearly_summaries(ratings_df)))
    }
    assert sorted(audiences) == ["2021", "2022", "2023", "all"]
    assert all(97_000 <= audience <= 103_000 for audience in audiences.values())
