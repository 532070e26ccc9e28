"""Test the Jaccard similarity join against an all-pairs comparison in pure Python."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    ascii_lower,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from velolake.llm.jaccard_join import JaccardJoin


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def brute_force_components(rows, threshold=0.75, width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components):
        yield doc_id, len(doc_shingles), min(
            {rows[idx][0] for idx in component} - {None}, default=None
        )


def generate_near_duplicates(seed, num_docs):
    """Generate texts by randomly editing earlier ones, giving varied chains and similarities."""
    rng = random.Random(seed)
    texts = [generate_text(1_000 + n, rng.randint(6, 90)).split() for n in range(8)]
    while len(texts) < num_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 3)] = rng.choice(texts)[
                : rng.randint(0, 6)
            ]
        texts.append(words)
    return list(zip(rng.sample(range(100, 10_000), num_docs), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(block_bytes=30_000), JaccardJoin(threshold=0.9, width=2, orders=1)],
)
def test_components_match_brute_force(spark, join):
    rows = edge_case_rows() + generate_near_duplicates(0, 500)
    actual = collect_sorted_rows(
        join.components(documents(spark, rows)), "doc_id", "n_shingles", "component_id"
    )
    assert actual == sort_rows(brute_force_components(rows, join.threshold, join.width))


def test_finds_all_edges_between_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(1, 400)
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected = [
        sorted([min_id_by_shingles[left], min_id_by_shingles[right]])
        for left, right in combinations(min_id_by_shingles, 2)
        if meets_jaccard_threshold(left, right, 0.75)
    ]
    actual = [
        sorted(row[:2]) for row in JaccardJoin().links(documents(spark, rows)).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G"),
        (3, "i j k l m n o"),
        (4, "i j k l m n"),
    ]
    docs = documents(spark, [*rows, rows[0], (5, None), (6, None)])
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        rows[2],
        rows[3],
        (5, None),
        (6, None),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs that reach verification in each pass."""
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, sets)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return pair_counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    words = generate_text(0, 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"w{n}", *words[n % 150 :]]))
        for n in range(3_000)
    ]
    components_df = JaccardJoin().components(documents(spark, rows))
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 3_000)
    ]
    assert sum(compared) < 3 * len(rows)


def test_sparse_cluster_without_hub_needs_few_candidate_pairs(spark, compared):
    rng = random.Random(0)
    words = generate_text(0, 150).split()
    deletions = (set(rng.sample(range(150), 4)) for _ in range(1_500))
    texts = (
        " ".join(word for i, word in enumerate(words) if i not in deleted)
        for deleted in deletions
    )
    rows = list(enumerate(texts))
    components_df = JaccardJoin().components(documents(spark, rows))
    assert collect_sorted_rows(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(brute_force_components(rows))
    assert sum(compared) < 0.1 * len(rows) ** 2 / 2


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().drop_near_copies(documents(spark, [])).isEmpty()
