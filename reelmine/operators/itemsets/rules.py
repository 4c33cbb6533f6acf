"""Association rule generation and rule-based recommendations."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array

from reelmine.operators.itemsets.baskets import Baskets
from reelmine.plans.lineage import materialize
from reelmine.plans.ranking import top_k
from reelmine.plans.skew import repartition_across_cores, skew_join


def generate_association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Return (antecedent, consequent, support, confidence, lift) for single-consequent rules.

    `itemsets` must hold all frequent itemsets of the `n_baskets` baskets, which avoids rescanning
    them. Confidence is compared using integer arithmetic, so rules exactly at the threshold pass.
    """
    candidate_rules = (
        itemsets.filter("size > 1")
        .selectExpr("items", "support", "explode(items) AS consequent")
        .selectExpr(
            "array_remove(items, consequent) AS antecedent", "consequent", "support"
        )
    )
    antecedents = itemsets.selectExpr("items AS antecedent", "support AS n_antecedent")
    consequents = itemsets.filter("size = 1").selectExpr(
        "items[0] AS consequent", "support AS n_consequent"
    )
    strong_rules = candidate_rules.join(antecedents, "antecedent").filter(
        f"support * {min_confidence.denominator} >= n_antecedent * {min_confidence.numerator}"
    )
    return skew_join(strong_rules, consequents, "consequent").selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / n_antecedent AS confidence",
        f"support / n_antecedent / (n_consequent / {n_baskets}) AS lift",
    )


def recommend_by_rules(rules: DataFrame, baskets: Baskets, n: int) -> DataFrame:
    """Return (basket_id, rank, item, confidence) for each basket's top `n` recommendations.

    Each basket is first reduced to a pattern of the items that appear in any rule, so the rules
    bound its length. Rules are matched once per distinct pattern rather than once per basket.
    """
    rules = materialize(
        rules.selectExpr(
            "antecedent[0] AS item", "antecedent", "consequent", "confidence"
        )
    )
    rule_items = rules.selectExpr(
        "explode(array_append(antecedent, consequent)) AS item"
    )
    patterns = materialize(
        skew_join(baskets.cells, rule_items.distinct(), "item", "left_semi")
        .groupBy("basket_id")
        .agg(sort_array(collect_list("item")).alias("pattern"))
    )
    distinct_patterns = repartition_across_cores(
        patterns.select("pattern").distinct(), "pattern"
    )
    pattern_items = distinct_patterns.selectExpr("pattern", "explode(pattern) AS item")
    candidates = (
        skew_join(pattern_items, rules, "item")
        .filter("NOT array_contains(pattern, consequent)")
        .filter("size(array_except(antecedent, pattern)) = 0")
        .groupBy("pattern", "consequent")
        .agg(F.max("confidence").alias("confidence"))
    )
    recommendations = top_k(
        candidates, ["pattern"], [desc("confidence"), "consequent"], n
    )
    return skew_join(patterns, recommendations, "pattern").selectExpr(
        "basket_id", "rank", "consequent AS item", "confidence"
    )
