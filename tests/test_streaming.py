"""Every job gets its rows shuffled and in parts, is stopped in mid-batch, and is resumed."""

import random
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from reelmine.queries import streams, streams_sql
from reelmine.schemas import TABLE_SCHEMAS
from reelmine.sinks.versions import Table, VersionedFolder
from reelmine.sources.dataset import stream_parquet
from reelmine.sources.text import stream_lines
from reelmine.streaming.itemsets import BundleSupport
from reelmine.streaming.ratings import LatestRatings, RatingIngest
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import (
    SimulatedCrash,
    to_arrow_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    stored,
)

JOBS = {
    streams.stream_rating_ingest: ("rating_csv_lines", streams_sql.LINES_PER_FILE),
    streams.stream_latest_ratings: ("ratings", streams_sql.LATEST_RATINGS),
    streams.stream_bias_model: ("ratings", streams_sql.BIASES_FROM_ALL_ROWS),
    streams.stream_bundle_support: ("ratings", streams_sql.BUNDLES_REACHING_SUPPORT),
    streams.stream_monthly_frequent_movies: (
        "ratings",
        streams_sql.MONTHLY_FREQUENT_MOVIES,
    ),
    streams.stream_item_cf_scoring: ("test_pairs", streams_sql.SERVED_PREDICTIONS),
    streams.stream_error_monitor: ("rating_updates", streams_sql.DAILY_ERRORS),
    streams.stream_micro_clusters: ("specimens", streams_sql.GRID_SUMMARIES),
}


def write_input_batch(folder, name, rows):
    folder.mkdir(exist_ok=True)
    part = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[name]), part)


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_a_resumed_stream_loses_and_repeats_nothing(spark, tmp_path_factory, query):
    streamed, sql = JOBS[query]
    whole, data, output = (
        tmp_path_factory.mktemp(name) for name in ("whole", "data", "output")
    )
    tables = generate_edge_case_tables()
    rows = random.Random(3).sample(tables[streamed], len(tables[streamed]))
    # The scoring model is fixed by all test pairs, so later requests can only repeat them.
    parts = (rows, rows[:30]) if streamed == "test_pairs" else (rows[::2], rows[1::2])
    write_dataset(whole, {**tables, streamed: parts[0] + parts[1]})
    for name in TABLE_SCHEMAS:
        write_input_batch(
            data / f"{name}.parquet",
            name,
            parts[0] if name == streamed else tables[name],
        )
    query(spark, str(data), str(output))

    def write_then_stop(*args, write=Table._write):
        write(*args)
        raise SimulatedCrash("stopped on purpose")

    write_input_batch(data / f"{streamed}.parquet", streamed, parts[1])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_write", write_then_stop)
        query(spark, str(data), str(output))
    assert_same_rows(
        query(spark, str(data), str(output)), collect_rows(run_sql(sql, whole))
    )


def test_ingest_writes_each_line_to_one_table(spark, tmp_path):
    # Made-up lines, one of them broken on purpose.
    for line_id, line in enumerate(
        ["userId,movieId,rating", "1,2,3.5", "1,2,3.5", "1,x,3"]
    ):
        write_input_batch(
            tmp_path / "in", "rating_csv_lines", [(line_id, "a.csv", line)]
        )
    job = RatingIngest(spark, f"{tmp_path}/out")
    lines = stream_parquet(
        spark, f"{tmp_path}/in", TABLE_SCHEMAS["rating_csv_lines"], files_per_batch=2
    )
    assert_same_rows(job.catch_up(lines), [("a.csv", 1, 2, 1, 7.0)])
    assert_same_rows(
        job.ratings.read(), [(line_id, "a.csv", 1, 2, 3.5) for line_id in (1, 2)]
    )
    assert_same_rows(job.quarantine.read(), [(3, "a.csv", "1,x,3")])


def test_a_running_ingest_picks_up_text_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = RatingIngest(spark, f"{tmp_path}/out")
    running = job.start(
        stream_lines(spark, f"{tmp_path}/in"), processingTime="200 milliseconds"
    )
    try:
        for name in ("a.csv", "b.csv"):
            (tmp_path / name).write_text("userId,movieId,rating\n1,2,3.5\r\n\n")
            (tmp_path / name).rename(tmp_path / "in" / name)
            running.processAllAvailable()
    finally:
        running.stop()
    assert_same_rows(
        job.result(), [(name, 1, 1, 1, 3.5) for name in ("a.csv", "b.csv")]
    )


def test_a_batch_writes_no_more_as_a_bundle_gets_popular(spark, tmp_path):
    def day(number):
        return datetime(2024, 1, number, tzinfo=timezone.utc)

    # Each batch brings ten new users, ever earlier, and a movie of no bundle.
    for batch in range(4):
        users = range(10 * batch, 10 * batch + 10)
        rows = [
            (user, movie, 3.0, day(20 - batch))
            for user in users
            for movie in (1, 2, 99)
        ]
        write_input_batch(tmp_path / "in", "ratings", rows)
    bundles = stored(spark, [(7, 1), (7, 2)], TABLE_SCHEMAS["movie_bundles"])
    job = BundleSupport(spark, f"{tmp_path}/out", bundles, min_support=12)
    result = job.catch_up(
        stream_parquet(spark, f"{tmp_path}/in", TABLE_SCHEMAS["ratings"], 1)
    )
    assert_same_rows(result, [(7, 40, day(18))])
    for name, n_rows in {"first_ratings": 20, "completions": 10, "supports": 1}.items():
        versions = VersionedFolder(spark, f"{tmp_path}/out/{name}").committed()
        assert [each.notes["rows"] for each in versions] == [n_rows] * 4


def test_state_is_kept_off_the_heap_in_a_plain_session(spark, tmp_path):
    plain = spark.newSession()
    write_input_batch(tmp_path / "in", "ratings", [(1, 2, 3.0, None)])
    arrivals = stream_parquet(plain, f"{tmp_path}/in", TABLE_SCHEMAS["ratings"])
    LatestRatings(plain, f"{tmp_path}/out").catch_up(arrivals)
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in plain.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
