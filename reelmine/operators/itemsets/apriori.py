"""Level-wise Apriori mining that checkpoints each completed level so long runs can resume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.itemsets.baskets import Baskets, RelativeSupport
from reelmine.operators.itemsets.mining import (
    ItemsetMiner,
    level_to_itemsets,
    flatten_single_stratum,
)
from reelmine.plans.lineage import fingerprint
from reelmine.sinks.versions import Table

_LEVEL_SCHEMA = "prefix array<bigint>, item bigint, supports array<bigint>"


def apriori(baskets: Baskets, support: int | RelativeSupport, path: str) -> DataFrame:
    """Return (items, size, support) for all frequent itemsets, committing each level under `path`.

    Levels committed by an earlier run with the same baskets and support are reused. Levels from
    any other run are replaced.
    """
    min_support = baskets.min_support(support)
    miner = ItemsetMiner(baskets, [min_support])
    levels_table = Table(baskets.cells.sparkSession, path, _LEVEL_SCHEMA)
    run_key = f"{fingerprint(baskets.cells)} at support {min_support}"

    checkpoint = levels_table.latest()
    if checkpoint is None or checkpoint.notes["run"] != run_key:
        checkpoint = levels_table.replace(miner.first_level(), run=run_key, size=1)
    n_items = checkpoint.notes.get("n_items", checkpoint.notes["rows"])

    size, projection = 0, None
    # A frequent (k + 1)-itemset needs k + 1 frequent k-subsets, so stop if a level has k or fewer.
    while checkpoint.notes["rows"] > checkpoint.notes["size"]:
        size += 1
        level = levels_table.read().filter(F.size("prefix") == size - 1)
        projection = (
            projection.descend(level) if projection else miner.project(level, n_items)
        )
        if size == checkpoint.notes["size"]:
            checkpoint = levels_table.add(
                miner.next_level(projection),
                run=run_key,
                size=size + 1,
                n_items=n_items,
            )
    return flatten_single_stratum(level_to_itemsets(levels_table.read()))
