"""Test the quality rules against a pure-Python reference and a synthetic violation of each rule."""

import random
import re
from collections import Counter

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from velolake.llm.quality_rules import RULES, Rule, assess_quality, drop_rejected

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#<é\t", "\n", " \r\n"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    actual = collect_sorted_rows(
        assess_quality(documents(spark, rows)), "doc_id", *MEASURES
    )
    assert actual == sort_rows((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    clean_text = generate_text(0, 100)
    lines = [generate_text(seed, 12) for seed in range(8)]
    violations = {
        "too_short": generate_text(0, 9),
        "repeated_passages": f"{clean_text} {clean_text}",
        "word_length": " ".join(word * 9 for word in clean_text.split()),
        "symbols": clean_text.replace(" ", " | "),
        "few_letters": " ".join(str(n**5) for n in range(40)),
        "capitals": clean_text.upper(),
        "few_stop_words": clean_text.replace(" ", "x "),
        "stutter": " ".join(f"{word} {word}" for word in clean_text.split()),
        "repeated_lines": clean_text + "\nmenu" * 4,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    assert list(violations) == [rule.name for rule in RULES]
    docs = documents(spark, enumerate([*violations.values(), clean_text]))
    failed_rules = [
        names
        for _, names in collect_sorted_rows(
            assess_quality(docs), "doc_id", "failed_rules"
        )
    ]
    assert all(name in names for name, names in zip(violations, failed_rules))
    filtered_df = drop_rejected(docs)
    assert (
        collect_sorted_rows(filtered_df, "text") == [(clean_text,)]
        and filtered_df.columns == docs.columns
    )


def test_ratio_equal_to_threshold_passes(spark):
    rule = Rule("symbols", "n_symbols", per="n_words", most=0.29)
    docs = documents(spark, [(n, "# " * n + "a " * (100 - n)) for n in (29, 30)])
    assert collect_sorted_rows(assess_quality(docs, [rule]), "doc_id", "kept") == [
        (29, True),
        (30, False),
    ]


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_folder):
    plan = get_executed_plan(
        assess_quality(spark.read.parquet(f"{sample_folder}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
