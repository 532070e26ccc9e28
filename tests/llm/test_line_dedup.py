"""Test line deduplication against a pure-Python reference that counts documents per line."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from velolake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

FOOTER = "All rights reserved by the invented press"


def brute_force_line_dedup(rows, select_keep_id):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < 40
            or len(ids_by_line[key]) < 5
            or doc_id == select_keep_id(ids_by_line[key] - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("crowd_rows", [2, 256])
def test_kept_lines_match_brute_force(spark, keep, choose, crowd_rows):
    rng = random.Random(0)
    line_pool = [FOOTER, f" \t{FOOTER.upper()}\r", "", "😀" * 39, "é" * 40, "É" * 40]
    line_pool += [generate_text(seed, 12) for seed in range(40)]
    ids = [*range(100, 150), 149, None]
    rows = edge_case_rows() + [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for doc_id in ids
    ]
    rows += rows[-5:]
    docs = documents(spark, rows)
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, keep=keep, crowd_rows=crowd_rows)
    )
    expected = sort_rows(brute_force_line_dedup(rows, choose))
    assert collect_sorted_rows(deduped_df) == expected and any(
        row[2] for row in expected
    )


@pytest.mark.parametrize("crowd_rows", [1, 256])
def test_bitmaps_are_run_length_encoded_and_once_keeps_first_occurrence(
    spark, crowd_rows
):
    rows = [
        (1, f"a\n{FOOTER}\nb\n{FOOTER}"),
        (2, f"{FOOTER}\nc\nd\n{FOOTER}\ne"),
        (3, "f"),
    ]
    docs = documents(spark, rows)
    bitmaps = build_keep_bitmaps(
        docs, min_documents=2, once=True, crowd_rows=crowd_rows
    )
    runs = collect_sorted_rows(bitmaps, "document.doc_id", "keep_runs")
    assert runs == [(1, [(0, 3)]), (2, [(1, 2), (4, 1)])]


def test_deduplicates_document_with_many_lines(spark):
    docs = documents(spark, [(1, FOOTER), (2, f"{FOOTER}\nx\n" * 50_000)])
    actual = collect_sorted_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents=2))
    )
    assert actual == [(1, 1, 0, FOOTER), (2, 100_001, 50_000, "x\n" * 50_000)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).isEmpty()
