"""Tests for pattern-based and novelty-based secret detection. All credentials are fake."""

import random
import re
import string

from pyspark.sql.functions import col

from reelmine.llm import queries
from reelmine.llm.secret_scan import NoveltyMeter, SecretScanner
from tests.llm.support import create_corpus, generate_text, read_sample_rows, sha256
from tests.support import assert_same_rows


def random_key(seed: int, length: int = 28) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def scan_secrets(spark, texts, scanner=SecretScanner()) -> list[list[tuple[str, str]]]:
    spans = dict(scanner.scan(create_corpus(spark, enumerate(texts))).collect())
    return [
        [(s.kind, text[s.start : s.end]) for s in spans[i]]
        for i, text in enumerate(texts)
    ]


def test_base_pattern_boundary_cases(spark):
    digits = "0123456789abcdef"
    cases = {
        f'😀é API_KEY\' = "{digits}"': [
            ("assign", f"API_KEY' = \"{digits}"),
            ("hex", digits),
        ],
        "token=aaaaaaaaaaa token:xxxxxxxxxxxx": [("assign", "token:xxxxxxxxxxxx")],
        "secret=token :xxxxxxxxxxxx": [],
        "ſecret=xxxxxxxxxxxx": [],
        f"AKIA{'A' * 13} AKIA{'B' * 14}": [("access", f"AKIA{'B' * 14}")],
        f"{digits[1:]} {digits.upper()}": [],
        f"{'. ' * 500_000}{digits}": [("hex", digits)],
        "": [],
        None: [],
    }
    assert scan_secrets(spark, list(cases)) == list(cases.values())


def test_incompressible_strings_are_reported_in_sensitive_contexts_only(spark):
    contexts = [
        "signing_key => '{}'",
        "Authorization: Bearer {}",
        "postgres://app:{}@db.example/main",
        "the deploy key for staging is {}, keep it safe",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ]
    keys = [f"7{random_key(seed, 20 + 3 * seed)}" for seed in range(100)]
    texts = [contexts[i % len(contexts)].format(key) for i, key in enumerate(keys)]
    assert scan_secrets(spark, texts) == [[("novel", key)] for key in keys]

    benign_texts = [
        f"the parcel number is {keys[0]}",
        "auth_handler = defaultCredentialsProvider",
        "signing_key: YOUR_PRIVATE_VALUE_HERE",
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxx",
        "def quibbleFrobnicator(): ...\ndef zorgWibble(): ...\nkey = zorgWibbleFrobnicator()",
    ]
    assert scan_secrets(spark, benign_texts) == [[]] * len(benign_texts)
    assert scan_secrets(spark, [f"pwd={keys[0]} pwd={keys[0]}"]) == [
        [("novel", keys[0])] * 2
    ]


def test_priming_learns_corpus_identifiers_but_not_leaked_secrets(spark):
    identifier = "qwyzzle_vorpmunch"
    key = "".join(filter(str.isalpha, random_key(1, 40)))
    scanner = SecretScanner.primed_on(
        create_corpus(spark, [(i, f"{identifier}({key})") for i in range(50)])
    )
    assert scanner.identifiers == [identifier]
    texts = [f"key = {identifier}", f"key = {key}"]
    assert scan_secrets(spark, texts) == [[("novel", identifier)], [("novel", key)]]
    assert scan_secrets(spark, texts, scanner) == [[], [("novel", key)]]
    assert NoveltyMeter([identifier]).novelty(identifier, "") < 0.4


def test_redaction_and_edge_case_rows(spark):
    docs = [
        (1, f"a token={'0f' * 10}, b pwd={random_key(2)}"),
        (2, None),
        (2, ""),
        (None, generate_text(0, 9)),
    ]
    corpus_df = create_corpus(spark, docs)
    scanner = SecretScanner.primed_on(create_corpus(spark, []))
    redacted_df = corpus_df.select("doc_id", scanner.redact(col("text")))
    assert_same_rows(redacted_df, [(1, "a [SECRET], b pwd=[SECRET]"), *docs[1:]])
    assert (
        scanner.scan(corpus_df).count(),
        scanner.scan(create_corpus(spark, [])).count(),
    ) == (4, 0)


def test_sample_corpus_matches_reference(spark, data_root):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    data_dir, expected = data_root / "sf0.1", []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append((doc_id, *counts, sha256(",".join(span[2] for span in spans))))
    assert any(row[1] for row in expected) and any(row[3] for row in expected)
    assert_same_rows(
        queries.document_secrets(spark, str(data_dir)).drop("spans", "n_novel"),
        expected,
    )
