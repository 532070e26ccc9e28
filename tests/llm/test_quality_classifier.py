"""Test the sharded Kneser-Ney model against a reference implementation and as a classifier."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from velolake.llm.columns import in_fold
from velolake.llm.corpus import read_documents, read_labels
from velolake.llm.kneser_ney import TrigramModel
from velolake.llm.perplexity import compute_perplexities
from velolake.llm.quality_classifier import classify
from velolake.llm.smoothing import FALLBACK_DISCOUNTS

TRUSTED_TEXTS = [
    generate_text(seed, 60, "ka lo mi ne su") for seed in range(200, 400)
] + [None, "", "ka"] * 2
NUMBERED_WORDS = 100


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in self.plain(text)}
        trigrams = Counter(ngram for text in texts for ngram in self.grams(text))
        bigrams = Counter()
        for ngram, count in trigrams.items():
            bigrams[ngram[1:]] += count if ngram[1] == "<s>" else 1
        unigrams = Counter(ngram[1:] for ngram in bigrams)
        self.after = defaultdict(dict)
        for counts in (unigrams, bigrams, trigrams):
            discounts = self.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count, discounts[min(count, 3) - 1]

    @staticmethod
    def plain(text):
        return [
            re.sub(r'^["(]|[.,;:!?")]$', "", word.lower()) for word in split_words(text)
        ]

    @staticmethod
    def discounts(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        padded = ["<s>", "<s>", *self.plain(text), "</s>"]
        return list(zip(padded, padded[1:], padded[2:]))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 2)
        )
        if not (successors := self.after.get(ngram[:-1])):
            return lower_order_prob
        total_count, total_discount = map(sum, zip(*successors.values()))
        count, discount = successors.get(ngram[-1], (0, 0))
        return (count - discount + total_discount * lower_order_prob) / total_count

    def perplexity(self, text):
        probabilities = [self.chance(ngram) for ngram in self.grams(text)]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return TrigramModel.fit(
        documents(spark, enumerate(TRUSTED_TEXTS)), NUMBERED_WORDS, 1_500
    )


def with_language(docs, lang=None):
    return docs.withColumn("lang", lit(lang).cast("string"))


@pytest.mark.parametrize(
    "context", [("<s>", "<s>"), ("the", "of"), ("<unk>", "ka"), ("x", "y")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(TRUSTED_TEXTS)
    vocabulary = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.chance((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def assert_matches_reference(scores, train_texts, rows):
    reference = ReferenceKneserNey(train_texts)
    expected = sort_rows(
        (doc_id, len(split_words(text)), reference.perplexity(text))
        for doc_id, text in rows
    )
    actual = collect_sorted_rows(scores, "doc_id", "n_words", "perplexity")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=2e-4
    )


@pytest.mark.parametrize(("block_bytes", "passes"), [(3_000, 1), (2**23, 3)])
def test_perplexities_match_reference(spark, model, block_bytes, passes):
    rows = [*edge_case_rows(), *enumerate(TRUSTED_TEXTS[100:], 100)]
    scores = compute_perplexities(
        with_language(documents(spark, rows)), model, block_bytes, passes
    )
    assert_matches_reference(scores, TRUSTED_TEXTS, rows)


def test_models_every_word_in_large_vocabulary(spark):
    train_texts = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in range(0, 90_000, 100)
    ] * 2
    model = TrigramModel.fit(
        documents(spark, enumerate(train_texts)), shard_tokens=50_000
    )
    assert model.sizes == [90_001, 90_900, 90_900]
    reversed_text = " ".join(reversed(train_texts[-1].split()))
    rows = [
        (1, train_texts[-1]),
        (2, reversed_text),
        (3, reversed_text.replace("w", "x")),
    ]
    scores = compute_perplexities(
        with_language(documents(spark, rows)), model, passes=1
    )
    assert_matches_reference(scores, train_texts, rows)
    assert [
        doc_id for _, doc_id in collect_sorted_rows(scores, "perplexity", "doc_id")
    ] == [1, 2, 3]


def test_skewed_word_with_many_successors_is_split_across_shards(spark):
    train_texts = [
        " ".join(f"the w{n}" for n in range(start, start + 50))
        for start in range(0, 10_000, 50)
    ]
    model = TrigramModel.fit(
        documents(spark, enumerate(train_texts)), 10, shard_tokens=1_000
    )
    assert model.tokens.max() < 1_300
    rows = [(1, train_texts[0]), (2, "the w7 the the w9000 w1 the")]
    scores = compute_perplexities(
        with_language(documents(spark, rows)), model, passes=1
    )
    assert_matches_reference(scores, train_texts, rows)


def test_scoring_handles_shards_without_trigrams(spark):
    train_texts = ["ka " * 2_000, "ka lo"]
    model = TrigramModel.fit(documents(spark, enumerate(train_texts)), shard_tokens=100)
    assert (model.tokens == 0).any()
    rows = [(n, f"ka w{n} ka") for n in range(50)]
    scores = compute_perplexities(
        with_language(documents(spark, rows)), model, passes=1
    )
    assert_matches_reference(scores, train_texts, rows)


def test_quantile_threshold_is_applied_per_language(spark, model):
    unseen_rows = [(n, generate_text(n, 60, "ka lo mi ne su")) for n in range(90)]
    noisy_rows = [(n, generate_text(n, 60).replace(" ", "## ")) for n in range(90, 100)]
    other_lang_rows = [(n, generate_text(n, n, "zy xu wo")) for n in range(100, 200)]
    docs = with_language(documents(spark, unseen_rows + noisy_rows), "aa").union(
        with_language(documents(spark, other_lang_rows))
    )
    kept_ids = {row.doc_id for row in classify(docs, model, 0.9).collect() if row.kept}
    assert kept_ids & set(range(100)) == set(range(90)) and 180 <= len(kept_ids) <= 182


def test_keeps_high_quality_and_rejects_most_low_quality_held_out_documents(
    spark, large_folder
):
    docs = read_documents(spark, large_folder)
    labels = read_labels(spark, large_folder)
    is_held_out = in_fold(4, 0)
    train_df = docs.join(
        labels.filter(~is_held_out).filter("quality = 1"), "doc_id", "left_semi"
    )
    classified_df = classify(docs, TrigramModel.fit(train_df)).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.35


def test_scores_all_edge_case_rows_and_classifies_ties_consistently(spark, model):
    docs = with_language(documents(spark, edge_case_rows() + [(50, "ka lo")] * 30))
    actual = classify(docs, model, keep_quantile=0.5).collect()
    assert len(actual) == len(edge_case_rows()) + 30
    assert {row.kept for row in actual if row.doc_id == 50} == {True}


def test_empty_model_keeps_all_documents_and_empty_input_returns_no_rows(spark):
    empty_df = with_language(documents(spark, []))
    empty_model = TrigramModel.fit(empty_df)
    assert (
        classify(with_language(documents(spark, edge_case_rows())), empty_model)
        .filter("NOT kept")
        .isEmpty()
    )
    assert classify(empty_df, empty_model).isEmpty()
