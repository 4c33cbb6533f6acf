"""Test URL filtering with static and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

from reelmine.llm import queries
from reelmine.llm.url_filter import classify_urls, mine_rules
from tests.llm.support import read_sample_rows, with_clashing_columns, words
from tests.support import assert_same_rows, stored

LABELLED_URLS = "url string, verdict string"


def judge(spark, pages, static_rules=queries.URL_RULES, mined_rules_df=None):
    pages = with_clashing_columns(stored(spark, pages, "page_id bigint, url string"))
    return classify_urls(
        pages,
        stored(spark, static_rules, "host string, path string, verdict string"),
        mined_rules_df,
    )


def test_longest_matching_static_rule_takes_precedence(spark, either_plan):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            1,
            "https://Example.COM/en/a?x=/",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://m.www.example.com/en/#a",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?/en/", "example.com", "", None, "allow"),
        (6, "x://net/fr/\n?to=http://a.com/", "net", "/fr/\n", "net/fr/", "block"),
        (7, "http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (8, "example.com/en/", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (None, f"://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
    ]
    result = judge(spark, [case[:2] for case in cases]).drop(
        "mined_tokens", "confidence"
    )
    assert_same_rows(result, [(page_id, *rest) for page_id, _, *rest in cases])


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(0)
    topics = "free pills news casino help".split()
    paths = [frozenset(rng.sample(topics, rng.randint(1, 3))) for _ in range(400)]

    def get_verdict(path):
        return "block" if {"free", "pills"} <= path or "casino" in path else "allow"

    urls = [
        f"http://example.org/{'-'.join(sorted(path))}/{i}"
        for i, path in enumerate(paths)
    ]
    labelled_urls = [
        *zip(urls[:300], map(get_verdict, paths)),
        (None, "block"),
        (urls[0], None),
    ]
    rules_df = mine_rules(
        stored(spark, labelled_urls * 2, LABELLED_URLS),
        min_support=0.025,
        min_confidence=0.9,
    )

    rule_metrics = {}
    for tokens in (
        frozenset(c) for size in (1, 2, 3) for c in combinations(topics, size)
    ):
        matching_verdicts = [
            get_verdict(path) for path in paths[:300] if tokens <= path
        ]
        for verdict in set(matching_verdicts):
            if matching_verdicts.count(verdict) >= max(
                0.025 * 300, 0.9 * len(matching_verdicts)
            ):
                rule_metrics[tokens, verdict] = (
                    matching_verdicts.count(verdict) / len(matching_verdicts),
                    matching_verdicts.count(verdict) / 300,
                )
    expected = [
        (sorted(f"path:{token}" for token in tokens), verdict, confidence, support)
        for (tokens, verdict), (confidence, support) in rule_metrics.items()
        if all(
            rule_metrics.get((tokens - {token}, verdict), (0,))[0] < confidence
            for token in tokens
        )
    ]
    assert ["path:free", "path:pills"] in [rule[0] for rule in expected]
    assert_same_rows(rules_df.drop("token"), expected)

    held_out_df = judge(spark, list(enumerate(urls))[300:], [], rules_df).select(
        "page_id", "verdict"
    )
    assert_same_rows(held_out_df, list(enumerate(map(get_verdict, paths)))[300:])


def test_frequent_host_with_long_common_path_yields_one_rule(spark):
    path = "/".join(words(0, 60))
    labelled_urls = [(f"http://a.example/{path}/{i}", "block") for i in range(50)]
    labelled_urls += [(f"http://b.example/{i}", "allow") for i in range(100)]
    rules_df = mine_rules(stored(spark, labelled_urls, LABELLED_URLS)).select(
        "tokens", "verdict"
    )
    assert_same_rows(rules_df, [(["host:a"], "block"), (["host:b"], "allow")])


def test_crawler_trap_yields_one_rule_per_path_segment_and_no_combinations(spark):
    segments = words(0, 60)
    trap_urls = [
        f"http://a.example/{'/'.join(segments[:depth])}" for depth in range(61)
    ]
    labelled_urls = [(f"{url}/{i}", "block") for url in trap_urls for i in range(5)]
    labelled_urls += [(f"http://b.example/{i}", "allow") for i in range(100)]
    rules_df = mine_rules(stored(spark, labelled_urls, LABELLED_URLS))
    expected = [("host:a", "block"), ("host:b", "allow")]
    expected += [(f"path:{segment}", "block") for segment in segments]
    assert_same_rows(
        rules_df.selectExpr("array_join(tokens, ' ') AS tokens", "verdict"), expected
    )


def test_handles_empty_input(spark):
    assert judge(spark, []).count() == 0


def test_sample_pages_use_longest_matching_rule(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = queries.url_verdicts(spark, str(data_dir)).collect()
    assert len(rows) == len(read_sample_rows(data_dir, "pages", "page_id"))
    for row in rows:
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, row.verdict)
        )
        assert (row.rule, row.verdict) == longest_match
    assert any(row.mined_tokens for row in rows)
