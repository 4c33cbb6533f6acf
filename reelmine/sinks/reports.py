"""Text and CSV reports. Each is a directory of part files whose names sort in report order."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, expr, lit, transform

from reelmine.functions.numbers import plain_decimal
from reelmine.operators.clustering.scoring import label_summary
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import add_row_number
from reelmine.plans.skew import materialize_if_needed
from reelmine.plans.tasks import union_all
from reelmine.schemas import USER_MOVIE_KEYS
from reelmine.sources.files import Location, get_task_file_system
from reelmine.sources.text import file_position

# The column headers of a predictions file.
PREDICTION_HEADER = ["UserID", "MovieID", "Pred_rating"]
# Line prefixes used in the cluster report.
CLUSTER_TITLE_PREFIX = "Cluster: "
CLUSTER_SIZE_PREFIX = "Number of points in this cluster:"
MISASSIGNED_TOTAL_PREFIX = "Number of points wrongly assigned:"


def format_itemset_lines(ordered_itemsets: DataFrame) -> DataFrame:
    """Return (size, n_sets, line), with the ordered itemsets of each size joined by commas."""
    line_expr = "array_join(sort_array(collect_list(struct(position, itemset))).itemset, ',') AS line"
    return ordered_itemsets.groupBy("size").agg(
        count("*").alias("n_sets"), expr(line_expr)
    )


def write_itemset_report(ordered_itemsets: DataFrame, path: str) -> None:
    """Write ordered itemsets as one line per size, e.g. (1,2),(1,3). Empty input writes no lines.

    Each line is a separate part file. Spark's text writer needs the whole line as one string, so
    tasks stream the itemsets to the file in batches instead, which supports any line length.
    """
    output_dir = Location(ordered_itemsets.sparkSession, path)
    output_dir.create_folder()
    sorted_df = ordered_itemsets.repartition("size").sortWithinPartitions(
        "size", "position"
    )
    write_partition = partial(_stream_itemset_lines, output_dir.uri())
    sorted_df.select("size", "itemset").mapInArrow(
        write_partition, "size bigint"
    ).count()


def _stream_itemset_lines(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = get_task_file_system(uri)
    chunks = (
        (
            size,
            ",".join(
                batch["itemset"].filter(pc.equal(batch["size"], size)).to_pylist()
            ),
        )
        for batch in batches
        for size in batch["size"].unique().to_pylist()
    )
    for size, line_chunks in groupby(chunks, itemgetter(0)):
        # Readers skip hidden files, so partial output from a failed task attempt is ignored.
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for i, (_, chunk) in enumerate(line_chunks):
                stream.write(f"{',' if i else ''}{chunk}".encode())
            stream.write(b"\n")
        fs.move(temp_path, f"{output_dir}/part-{size:05d}.txt")
        yield pa.record_batch({"size": [size]})


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write unrounded predictions as CSV, sorted by user and then movie."""
    sorted_df = predictions.select(*USER_MOVIE_KEYS, "prediction").orderBy(
        *USER_MOVIE_KEYS
    )
    sorted_df.toDF(*PREDICTION_HEADER).write.csv(path, header=True)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions as (user_id, movie_id, prediction, position), numbered in file order."""
    schema = "user_id bigint, movie_id bigint, prediction double"
    df = spark.read.csv(path, schema, header=True).withColumn("place", file_position())
    return add_row_number(materialize(df), ["place"], "position").drop("place")


def write_accuracy_report(accuracy: DataFrame, path: str) -> None:
    """Write the five rows of an accuracy table as text: the histogram, then the totals."""
    histogram = accuracy.selectExpr(
        "bucket AS line_no", "concat(label, ': ', n) AS line"
    )
    totals = accuracy.filter("bucket = 0").selectExpr("""posexplode(array(
            concat('MSE = ', coalesce(string(mse), 'undefined')),
            concat('RMSE = ', coalesce(string(rmse), 'undefined')),
            concat('Scored pairs = ', n_scored)
        )) AS (line_no, line)""")
    lines = histogram.withColumn("part", lit(0)).union(
        totals.withColumn("part", lit(1))
    )
    lines.repartition(1).sortWithinPartitions("part", "line_no").select(
        "line"
    ).write.text(path)


def format_cluster_report_lines(members: DataFrame) -> DataFrame:
    """Format (cluster_id, point_id, features, label) rows as (line_no, line) report rows.

    Each cluster section has its majority label, its members sorted by label, its size and a blank
    line. The last line counts points whose label differs from their cluster's majority label.
    Unlabelled points are excluded.
    """
    members = members.filter("label IS NOT NULL")
    clusters = materialize_if_needed(label_summary(members))
    formatted_features = transform("features", plain_decimal)
    member_lines = members.select(
        expr("struct(0, cluster_id, 1, label, point_id)"),
        concat(lit("["), concat_ws(", ", formatted_features, "label"), lit("]")),
    )
    cluster_lines = clusters.selectExpr(f"""stack(3,
            struct(0, cluster_id, 0, '', 0L), concat('{CLUSTER_TITLE_PREFIX}', majority_label),
            struct(0, cluster_id, 2, '', 0L), concat('{CLUSTER_SIZE_PREFIX}', n_labelled),
            struct(0, cluster_id, 3, '', 0L), ''
        )""")
    footer_line = clusters.selectExpr(
        "struct(1, 0L, 0, '', 0L)",
        f"concat('{MISASSIGNED_TOTAL_PREFIX}', coalesce(sum(n_wrong), 0))",
    )
    sort_key_type = "struct<part: int, cluster_id: bigint, section: int, label: string, point_id: bigint>"
    line_dfs = [
        df.toDF("place", "line").withColumn("place", col("place").cast(sort_key_type))
        for df in (member_lines, cluster_lines, footer_line)
    ]
    return add_row_number(union_all(line_dfs), ["place"], "line_no").select(
        "line_no", "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (line_no, line) rows as text, sorted by line number."""
    lines.orderBy("line_no").select("line").write.text(path)
