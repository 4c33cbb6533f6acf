"""Mine and report frequent movie sets or user groups from '::'-delimited rating and user files."""

from pyspark.sql import SparkSession

from reelmine.jobs import JobOutput
from reelmine.operators.itemsets.analysis import order_itemsets
from reelmine.operators.itemsets.baskets import CASES, RelativeSupport
from reelmine.operators.itemsets.mining import frequent_itemsets
from reelmine.plans.lineage import scratch_scope
from reelmine.plans.tasks import run_concurrently
from reelmine.sinks.reports import write_itemset_report
from reelmine.sinks.versions import VersionedFolder, write_table
from reelmine.sources.files import require_paths
from reelmine.sources.text import read_interactions, read_users


def run_frequent_sets(
    spark: SparkSession,
    case: int,
    ratings_path: str,
    users_path: str,
    support: int | RelativeSupport,
    output: str,
) -> JobOutput:
    """Mine itemsets for case 1 (movie sets of male users) or case 2 (groups of female users).

    `support` is an absolute basket count or a `RelativeSupport` percentage. Writes the
    case<case>_<support> report, the skipped lines and the `itemsets` table. The result is
    `itemsets`: (itemset, size, support, position).
    """
    if case not in CASES:
        raise ValueError(f"case must be one of {list(CASES)}, not {case!r}")
    if not isinstance(support, RelativeSupport) and support < 1:
        raise ValueError(f"support must be at least 1, not {support}")
    require_paths(spark, ratings_path, users_path)

    with scratch_scope(spark), VersionedFolder(spark, output).new_version() as version:
        interactions, users = run_concurrently(
            spark,
            lambda: read_interactions(spark, ratings_path).set_aside(
                f"{version.path}/skipped_ratings"
            ),
            lambda: read_users(spark, users_path).set_aside(
                f"{version.path}/skipped_users"
            ),
        )
        baskets = CASES[case].baskets(interactions, users)
        min_support = baskets.min_support(support)
        sorted_itemsets = order_itemsets(frequent_itemsets(baskets, min_support))
        itemsets = write_table(sorted_itemsets, f"{version.path}/itemsets")
        write_itemset_report(
            itemsets, f"{version.path}/{CASES[case].report_name(min_support)}"
        )
    return JobOutput(version.path, itemsets)
