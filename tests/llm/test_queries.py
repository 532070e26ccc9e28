"""Test queries on the sample corpus against reference SQL, expected column values and labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.test_quality_rules import MEASURES, brute_force
from tests.llm.test_secret_scan import find_signature_spans
from tests.support.compare import assert_same_rows
from velolake.llm import definitions, queries
from velolake.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def corpus(sample_folder):
    docs = pd.read_parquet(f"{sample_folder}/documents.parquet")
    return docs.merge(pd.read_parquet(f"{sample_folder}/labels.parquet"), "left")


@pytest.fixture
def run(spark, sample_folder, corpus):
    return lambda query: query(spark, sample_folder).toPandas().merge(corpus)


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, definitions.EXACT_DEDUP),
        (queries.line_dedup, definitions.LINE_DEDUP),
        (queries.jaccard_join, definitions.JACCARD_COMPONENTS),
    ],
    ids=["exact", "lines", "near"],
)
def test_query_matches_reference_sql(spark, sample_folder, corpus, query, statement):
    with duckdb.connect() as connection:
        expected = pa.table(connection.register("documents", corpus).sql(statement))
    assert_same_rows(query(spark, sample_folder), expected)


def test_packing_checksums_match_tokenizer_and_padding_is_low(run, corpus):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(list(corpus.text), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(corpus.doc_id, encodings)
    }
    pieces = run(queries.packing)
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    seq_lengths = pieces.groupby("sequence_id").length.sum()
    padded_lengths = seq_lengths.where(seq_lengths & (seq_lengths - 1) == 0, 2048)
    assert seq_lengths.max() == 2048
    assert (
        seq_lengths.sum()
        == sum(map(len, token_ids.values()))
        > 0.99 * padded_lengths.sum()
    )


def test_secret_digests_match_and_clean_documents_are_not_flagged(run):
    for row in run(queries.secret_scan).itertuples():
        spans = [":".join(map(str, span)) for span in find_signature_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_quality_rules_extend_base_rules_and_keep_high_quality_documents(run):
    result = run(queries.quality_rules)
    assert list(result[list(MEASURES)].itertuples(index=False)) == list(
        map(brute_force, result.text)
    )
    assert result.base_failed.equals(
        result.eval("n_words < 10 | 5 * n_repeat_words > n_words")
    )
    assert not result.kept[result.base_failed].any()
    keep_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.99


def test_sentence_pieces_round_trip_every_text(run, corpus):
    assert run(queries.sentence_pieces).round_trip.sum() == len(corpus)


def test_identifies_language_of_held_out_documents(run):
    result = run(queries.language_id)
    assert result.held_out.equals(assign_folds(result.doc_id, 4) == 2)
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_quality_classifier_rejects_low_quality_more_often_than_unlabelled_documents(
    run,
):
    result = run(queries.quality_classifier)
    assert result.groupby("lang").kept.mean().between(0.89, 0.92).all()
    assert (
        result.kept[result.quality == 0].mean()
        < 0.4 * result.kept[result.quality.isna()].mean()
    )


def test_flags_held_out_toxic_documents(run):
    result = run(queries.toxicity)
    assert result.held_out.equals(assign_folds(result.doc_id, 3) == 1)
    flag_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.8
