"""Test the secret scanner against a pure-Python reference. All credentials are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from velolake.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretScanner,
    max_window_entropy,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_SIGNATURES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
RANDOM_KEY = "q7Zr2LmX9vKd4TnB8wYc1HsJ6pGf"


def find_signature_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_SIGNATURES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_signature_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token=",
        "API_KEY' : '",
        "Secret",
        "ſecret=",
        " = ",
        "AKIA",
        "Q7ZR2L",
        "😀",
        " ",
        "\n",
    ]
    fragments += ["0f3a9c1e7b2d4856", "abc"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != "entropy"])
        for doc_id, spans in SecretScanner().scan(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_signature_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("entry", CHARACTER_CLASSES, ids=["hex", "capitals", "base64"])
def test_sliding_window_entropy_matches_brute_force(spark, entry):
    def entropy(window):
        probabilities = [count / len(window) for count in Counter(window).values()]
        return -sum(p * math.log2(p) for p in probabilities)

    def max_entropy(value):
        starts = range(len(value) - entry.window + 1)
        return max(
            (entropy(value[start : start + entry.window]) for start in starts),
            default=None,
        )

    rng = random.Random(0)
    values = [
        "".join(rng.choices(entry.alphabet[: rng.randint(1, 66)], k=n))
        for n in range(90)
    ]
    entropy_df = documents(spark, enumerate(values)).select(
        "doc_id", max_window_entropy(col("text"), entry)
    )
    assert [bits for _, bits in collect_sorted_rows(entropy_df)] == pytest.approx(
        list(map(max_entropy, values)), abs=1e-7
    )


def test_detects_random_keys_of_every_character_class(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=30))
        for char_class in CHARACTER_CLASSES * 100
    ]
    scanned_rows = (
        SecretScanner()
        .scan(documents(spark, enumerate(f"é {key}." for key in keys)))
        .collect()
    )
    assert sum(("entropy", 2, 32) in row.spans for row in scanned_rows) >= 0.97 * len(
        keys
    )


def test_detects_key_at_any_offset_in_long_low_entropy_string(spark):
    texts = ["_" * offset + RANDOM_KEY[:24] + "_" * 600 for offset in range(480, 520)]
    scanned_df = SecretScanner().scan(documents(spark, enumerate(texts)))
    assert [spans for _, spans in collect_sorted_rows(scanned_df)] == [
        [("entropy", 0, len(t))] for t in texts
    ]


def test_allow_list_suppresses_entropy_but_not_signature_matches(spark):
    allowed_texts = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "theQuickBrownFoxJumpsOverLazyDogs",
    ]
    docs_df = documents(
        spark, enumerate([*allowed_texts, generate_text(0, 500), "password=example123"])
    )
    assert [
        spans for _, spans in collect_sorted_rows(SecretScanner().scan(docs_df))
    ] == [
        *[[]] * 4,
        [("assign", 0, 19)],
    ]
    assert all(
        spans
        for _, spans in collect_sorted_rows(SecretScanner(allow_list=()).scan(docs_df))[
            :3
        ]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    rows = [
        (1, f'😀 token = "{"0f3a9c1e" * 5}" and {RANDOM_KEY}'),
        (2, f"{RANDOM_KEY}\ufeffé"),
    ]
    clean_rows = [(3, None), (4, ""), (None, generate_text(0, 50))]
    docs_df = documents(spark, rows + clean_rows)
    redacted_df = SecretScanner().redact(docs_df, "#")
    expected = [(1, '😀 #" and #'), (2, "#\ufeffé"), *clean_rows]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert redacted_df.columns == docs_df.columns


def test_fully_redacts_text_with_many_secrets(spark):
    docs_df = documents(spark, [(1, "é passwd=abcd1234 " * 20_000)])
    assert collect_sorted_rows(SecretScanner().redact(docs_df, "#"), "text") == [
        ("é # " * 20_000,)
    ]


def test_plan_has_no_shuffle_or_python_udf(spark, sample_folder):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(SecretScanner().redact(docs_df))
    )


def test_empty_input_returns_no_rows(spark):
    assert SecretScanner().scan(documents(spark, [])).isEmpty()
