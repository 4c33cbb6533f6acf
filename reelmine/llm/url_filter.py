"""Classify URLs with a list of host and path rules, falling back to mined association rules.

The association rules are mined from labelled URLs with FP-growth. Each maps a combination of
tokens to the verdict, block or allow, of most URLs that contain it. This module uses only the
DataFrame and Spark ML APIs; no Python runs on the executors.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    substring_index,
    transform,
    xxhash64,
)

from reelmine.llm.frames import lower_ascii
from reelmine.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from reelmine.plans.skew import skew_join

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
# Minimum support count for a rule, however small the labelled set is.
MIN_EXAMPLES = 3

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_PREFIX = "verdict:"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` to `/`, `?`, `#` or the end); empty if none."""
    return lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?`, `#` or the end); empty if none."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, prefixed by URL part, e.g. `host:blog` or `path:en`."""

    def tokenize(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower_ascii(_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) as allowed or blocked.

    A matching listed rule takes precedence (see `apply_listed_rules`), then the best matching mined
    rule; unmatched pages are allowed. If `mined_rules` (see `mine_rules`) is omitted, rules are
    mined from the list's verdicts on these pages, which generalizes the list to similar URLs.

    Returns `page_id`, `host`, `path`, `rule` (the listed rule, or null), `verdict`, and the
    `mined_tokens` and `confidence` of the mined rule if one applied. A URL that is null or has no
    `://` has an empty host and path and no tokens, and is allowed. URL length is unlimited. Every
    row is classified, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    pages = pages.selectExpr("page_id", "coalesce(string(url), '') AS url")
    urls = materialize(pages.select("url").distinct())
    listed_matches = materialize(apply_listed_rules(urls, listed_rules))
    if mined_rules is None:
        mined_rules = mine_rules(listed_matches)
    mined_matches = apply_mined_rules(
        urls.join(listed_matches, "url", "left_anti"), mined_rules
    )
    verdicts = listed_matches.unionByName(mined_matches, allowMissingColumns=True)
    return skew_join(pages, verdicts, "url", "left").select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", lit("allow")).alias("verdict"),
        "mined_tokens",
        "confidence",
    )


def apply_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` (its host and path concatenated) and `verdict` for each matched URL.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule wins; ties go to the longer host, then to the block verdict.
    Rules with a null field or an empty host are ignored.
    """
    rules, metrics = materialize_with_metrics(
        rules.select(lower_ascii(col("host")).alias("domain"), "path", "verdict")
        .dropna()
        .filter("domain != ''"),
        depth=F.max(size(split("domain", r"\."))),
    )
    suffixes = [
        substring_index("host", ".", -n) for n in range(1, (metrics["depth"] or 1) + 1)
    ]
    domains = urls.select("url", url_host(col("url")).alias("host")).select(
        "url", explode(array_distinct(array(*suffixes))).alias("domain")
    )
    precedence = (
        "length(domain || path), length(domain), verdict, domain || path AS rule"
    )
    return (
        skew_join(domains, rules, "domain")
        .filter(startswith(url_path(col("url")), "path"))
        .groupBy("url")
        .agg(expr(f"max(struct({precedence})) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from all distinct rows of `labelled` (`url`, `verdict`).

    Returns `tokens`, `verdict`, `confidence`, `support` (a fraction of the labelled URLs) and the
    rule's rarest `token`, which is its index key. A rule is pruned if its confidence is no higher
    than that of the same rule with one token removed.
    """
    examples, n_examples = materialize_with_count(
        labelled.select("url", "verdict")
        .filter("verdict IN ('allow', 'block')")
        .dropna()
        .distinct()
    )
    min_count = max(min_support * n_examples, MIN_EXAMPLES - 0.5)
    token_rows = examples.select(
        "url", "verdict", explode(url_tokens(col("url"))).alias("token")
    )
    vocabulary = materialize(
        _select_informative_tokens(token_rows, min_count, n_examples)
    )
    # A token with a single verdict already has confidence 1, so its supersets would all be pruned.
    # Isolate it in its own basket; otherwise a crawler trap n levels deep generates 2^n itemsets.
    baskets, n_baskets = materialize_with_count(
        skew_join(token_rows, vocabulary.drop("n_urls"), "token")
        .groupBy("url", "verdict", expr("if(is_decisive, token, NULL) AS alone"))
        .agg(collect_list("token").alias("tokens"))
        .selectExpr(f"array_append(tokens, '{_VERDICT_PREFIX}' || verdict) AS items")
    )
    fp_growth = FPGrowth(
        minSupport=min(min_count / max(n_baskets, 1), 1.0),
        minConfidence=min_confidence,
        numPartitions=int(
            labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    rules = materialize(
        fp_growth.fit(baskets)
        .associationRules.filter(f"startswith(consequent[0], '{_VERDICT_PREFIX}')")
        .selectExpr(
            "array_sort(antecedent) AS tokens",
            f"substring(consequent[0], {len(_VERDICT_PREFIX) + 1}) AS verdict",
            "confidence",
            f"round(support * {n_baskets}) / {max(n_examples, 1)} AS support",
        )
    )
    postings = _drop_redundant_rules(rules).withColumn("token", explode("tokens"))
    return materialize(
        postings.join(vocabulary, "token")
        .groupBy(*rules.columns)
        .agg(expr("min(struct(n_urls, token)).token AS token"))
    )


def _select_informative_tokens(
    token_rows: DataFrame, min_count: float, n_examples: int
) -> DataFrame:
    """Select frequent tokens not present in every URL, keeping one of any that always co-occur.

    A site with n co-occurring tokens would otherwise generate 2^n equivalent frequent itemsets.
    `is_decisive` is true if all `n_urls` URLs containing the token have the same verdict.
    """
    is_blocked = col("verdict") == "block"
    return (
        token_rows.groupBy("token")
        .agg(
            count("*").alias("n_urls"),
            bit_xor(xxhash64("url", "verdict")).alias("urls"),
            (bool_and(is_blocked) == bool_or(is_blocked)).alias("is_decisive"),
        )
        .filter(f"n_urls >= {min_count} AND n_urls < {n_examples}")
        .groupBy("n_urls", "urls", "is_decisive")
        .agg(F.min("token").alias("token"))
        .select("token", "n_urls", "is_decisive")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    token_subsets = expr(
        "explode(transform(tokens, token -> array_remove(tokens, token)))"
    )
    general_rules = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS rival"
    )
    redundant = (
        rules.withColumn("shorter", token_subsets)
        .join(general_rules, ["shorter", "verdict"])
        .filter("confidence <= rival")
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def apply_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `verdict`, `mined_tokens` and `confidence` for URLs that match a mined rule.

    The rules form an inverted index, so a URL is joined only to rules keyed by one of its tokens.
    The highest-confidence match wins; ties go to the higher support, then to the block verdict.
    """
    token_rows = urls.select("url", explode(url_tokens(col("url"))).alias("token"))
    rule_tokens = materialize(rules.select(explode("tokens").alias("token")).distinct())
    probes = (
        skew_join(token_rows, rule_tokens, "token", "left_semi")
        .groupBy("url")
        .agg(collect_set("token").alias("present"))
        .withColumn("token", explode("present"))
    )
    return (
        skew_join(probes, rules, "token")
        .filter("size(array_except(tokens, present)) = 0")
        .groupBy("url")
        .agg(expr("max(struct(confidence, support, verdict, tokens)) AS best"))
        .selectExpr(
            "url", "best.verdict", "best.tokens AS mined_tokens", "best.confidence"
        )
    )
