"""Test language identification on synthetic languages, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from tests.llm.support import documents, sort_rows, edge_case_rows, generate_text
from tests.support.compare import collect_sorted_rows
from velolake.llm.language_id import LanguageFilter
from velolake.sources.files import create_literal_df

SYLLABLES = [consonant + vowel for consonant in "kmnstжç" for vowel in "aeiouя"]
LANGUAGES = {
    f"l{n:02}": " ".join(random.Random(n).sample(SYLLABLES, 12)) for n in range(11)
}


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string").repartition(2)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(n, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    mislabelled = [
        (generate_text(99, 80, syllables), "l00") for syllables in LANGUAGES.values()
    ]
    return make_labelled_df(
        spark, [*rows, *mislabelled, (None, "l00"), ("", "l01"), ("text", None)]
    )


def accuracy(spark, model):
    labels = list(LANGUAGES) * 20
    docs = documents(
        spark,
        [
            (n, generate_text(500 + n, 15, LANGUAGES[lang]))
            for n, lang in enumerate(labels)
        ],
    )
    return np.mean(
        [
            lang == labels[doc_id]
            for doc_id, lang, _ in collect_sorted_rows(model.predict(docs))
        ]
    )


def test_predicts_language_of_held_out_texts(spark, training):
    assert accuracy(spark, LanguageFilter.fit(training)) >= 0.99


def test_nearly_saturated_filter_does_not_bias_predictions(spark, training):
    model = LanguageFilter.fit(training, slot_bits=16)
    model.slots[:, 0] |= np.random.default_rng(0).random(len(model.slots)) < 0.93
    assert model.false_positive_rates()[0] > 0.8
    assert accuracy(spark, model) >= 0.95


def test_texts_without_letters_are_undetermined(spark, training):
    predictions = (
        LanguageFilter.fit(training)
        .predict(documents(spark, edge_case_rows()))
        .collect()
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_ties_are_broken_alphabetically(spark):
    model = LanguageFilter.fit(make_labelled_df(spark, [("same", "b"), ("same", "a")]))
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "Same!")]))) == [
        (1, "a", 0.5)
    ]


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    model = LanguageFilter.fit(make_labelled_df(spark, []))
    assert collect_sorted_rows(model.predict(documents(spark, [(1, "text")]))) == [
        (1, "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).isEmpty()
