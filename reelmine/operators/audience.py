"""Approximate distinct raters per movie, using HyperLogLog sketches that merge across periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_sketch_agg, hll_union_agg, isnotnull, lit

from reelmine.functions.times import utc_year
from reelmine.operators.ratings import has_valid_ids

# HyperLogLog with 2^14 registers gives a standard error of 0.8% in at most 16 kB. Low-cardinality
# sketches use a sparse representation, so their counts are nearly exact.
_LOG2_REGISTERS = 14


def yearly_summaries(rating_log: DataFrame) -> DataFrame:
    """Aggregate the rating log to (movie_id, year, n_rows, sketch).

    Map-side aggregation reduces even a hot key to one sketch per task.
    """
    return (
        rating_log.filter(has_valid_ids() & isnotnull("rated_at"))
        .groupBy("movie_id", utc_year("rated_at").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", _LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_audience(summaries: DataFrame) -> DataFrame:
    """Estimate distinct raters from the yearly sketches, without rescanning the rating log.

    Returns (movie_id, period, n_rows, audience), where `period` is a year or 'all'.
    """
    yearly = summaries.selectExpr(
        "movie_id", "string(year) AS period", "n_rows", "sketch"
    )
    overall = summaries.groupBy("movie_id").agg(
        lit("all").alias("period"),
        F.sum("n_rows").alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return yearly.unionByName(overall).selectExpr(
        "movie_id",
        "period",
        "n_rows",
        "least(hll_sketch_estimate(sketch), n_rows) AS audience",
    )
