"""Test the label model on simulated votes and the classifier on held-out synthetic toxic text."""

import random

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted_rows
from velolake.llm.label_model import LabelModel
from velolake.llm.toxicity import ToxicityModel
from velolake.sources.files import create_literal_df

INVENTED_SLURS = [f"grox{suffix}" for suffix in "a e im ul ot ar".split()]
ENGLISH_INSULTS = ["idiot", "stupid", "scum", "loser", "pathetic", "vermin"]


def make_corpus(doc_ids, toxic_terms):
    """Yield ``(doc_id, text)`` rows, adding three ``toxic_terms`` to every seventh document."""
    for doc_id in doc_ids:
        injected_terms = (
            random.Random(doc_id).sample(toxic_terms, 3) if doc_id % 7 == 0 else []
        )
        yield doc_id, " ".join([generate_text(doc_id, 120), *injected_terms])


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


def assert_classifies_accurately(spark, model, toxic_terms):
    scores = collect_sorted_rows(
        model.score(documents(spark, make_corpus(range(1_000, 1_200), toxic_terms)))
    )
    assert (
        np.mean([(score >= 0.7) == (doc_id % 7 == 0) for doc_id, score in scores])
        >= 0.99
    )


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 7 == 0)) for n in range(300)] + [
        (7, 0),
        (8, None),
        (None, 1),
    ]
    docs_df = documents(
        spark, [*make_corpus(range(600), INVENTED_SLURS), *edge_case_rows()]
    )
    return ToxicityModel.fit(docs_df, make_labels(spark, label_rows))


def test_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.3, 0.3], [0.8, 0.7, 0.75, 0.3, 0.6]])
    votes = (rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]).astype(int)
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.05)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert label_model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.05
    )
    assert (
        label_model.correlations[4, 5] > 0.8
        and abs(label_model.correlations[0, 4]) < 0.05
    )
    assert np.mean((label_model.posterior(votes) > 0.5) == y_true) > 0.95


def test_learns_out_of_lexicon_terms_from_labels(spark, model):
    assert_classifies_accurately(spark, model, INVENTED_SLURS)


def test_builtin_labeling_functions_suffice_without_labels(spark):
    docs_df = documents(spark, make_corpus(range(600), ENGLISH_INSULTS))
    assert_classifies_accurately(
        spark, ToxicityModel.fit(docs_df, make_labels(spark, [])), ENGLISH_INSULTS
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores = model.score(documents(spark, edge_case_rows())).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score < 0.1 for row in scores
    )


def test_empty_training_set_scores_non_toxic_and_empty_input_returns_no_rows(spark):
    empty_model = ToxicityModel.fit(documents(spark, []), make_labels(spark, []))
    assert empty_model.score(documents(spark, [(1, "text")])).first().score < 0.1
    assert empty_model.score(documents(spark, [])).isEmpty()
