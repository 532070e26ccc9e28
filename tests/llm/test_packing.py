"""Test that packing emits each token exactly once and builds full, balanced sequences and steps."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted_rows
from velolake.llm.packing import PackingLayout, assemble_sequences, pack_documents
from velolake.llm.tokenizing import TextEncoder
from velolake.llm.vocabularies import read_vocabulary

WORD_BPE = "word_bpe_49k.json"
SMALL_LAYOUT = PackingLayout(tiers=(32, 64, 128), workers=4, worker_tokens=256)


def decode_token_ids(payload):
    return np.frombuffer(payload, "<u4").tolist()


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(0)
    return documents(
        spark,
        [(n, generate_text(n, int(rng.lognormvariate(2.5, 1)))) for n in range(2_000)],
    )


@pytest.fixture(scope="module")
def pieces(mixed):
    return pack_documents(mixed, read_vocabulary(WORD_BPE), 1, SMALL_LAYOUT)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_every_token_appears_in_exactly_one_piece(spark, name):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    expected = Counter()
    actual = Counter()
    for doc_id, text in edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), pos, token_id) for pos, token_id in enumerate(ids)
        )
    for piece in pack_documents(
        documents(spark, edge_case_rows()), read_vocabulary(name), 1
    ).collect():
        indexed_tokens = list(enumerate(decode_token_ids(piece.ids), piece.start))
        assert len(indexed_tokens) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token_id)
            for pos, token_id in indexed_tokens
        )
    assert actual == expected


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    alphabet = [chr(code_point) for code_point in range(0x600)]
    fragments = [
        *string.punctuation,
        *"      aAéΣİß1",
        "the",
        "'s",
        "'re",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments + rng.sample(alphabet, 40), k=40))
        for _ in range(5_000)
    ]
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_BPE))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        TextEncoder(read_vocabulary(WORD_BPE)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_sequences_are_contiguous_and_only_last_per_task_needs_padding(pieces):
    pieces_pdf = pieces.toPandas().sort_values(["sequence_id", "offset"])
    sequences = pieces_pdf.groupby("sequence_id")
    assert (sequences["length"].cumsum() - pieces_pdf["length"]).equals(
        pieces_pdf["offset"]
    )
    padding = sequences["tier"].first() - sequences["length"].sum()
    assert padding.min() == 0 and (padding > 0).sum() <= 3


def test_all_tiers_are_used_and_short_documents_fill_long_sequences(pieces):
    pieces_pdf = pieces.toPandas()
    assert set(pieces_pdf["tier"]) == set(SMALL_LAYOUT.tiers)
    assert len(pieces_pdf.query("tier == 128 and offset > 0 and doc_tokens <= 32"))
    pieces_per_doc = pieces_pdf.query("doc_tokens <= 128").groupby("doc_id").size()
    assert (pieces_per_doc == 1).mean() > 0.9


def test_each_step_has_one_tier_and_balanced_worker_loads(pieces):
    pieces_pdf = pieces.toPandas().eval("cost = length ** 2")
    assert (pieces_pdf.groupby("step_id")["tier"].nunique() == 1).all()
    is_full = (
        pieces_pdf.groupby("step_id")["length"].transform("sum")
        == SMALL_LAYOUT.step_tokens
    )
    assert pieces_pdf[~is_full]["step_id"].nunique() <= 3
    loads = pieces_pdf[is_full].groupby(["step_id", "worker"])[["length", "cost"]].sum()
    assert (loads["length"] == SMALL_LAYOUT.worker_tokens).all()
    costs = loads["cost"].groupby("step_id")
    assert (costs.max() / costs.mean()).mean() < 1.02


def test_packing_is_independent_of_row_order_within_partition(mixed):
    def pack_sorted_by(column):
        docs = mixed.coalesce(1).sortWithinPartitions(column).checkpoint()
        return collect_sorted_rows(
            pack_documents(docs, read_vocabulary(WORD_BPE), 1, SMALL_LAYOUT)
        )

    assert pack_sorted_by("doc_id") == pack_sorted_by("text")


def test_assembled_sequences_preserve_piece_order(pieces):
    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    assert all(
        len(decode_token_ids(row.ids)) == sum(row.lengths) for row in sequences.values()
    )
    for piece in pieces.collect():
        ids = decode_token_ids(sequences[piece.sequence_id].ids)
        assert ids[piece.offset : piece.offset + piece.length] == decode_token_ids(
            piece.ids
        )


@pytest.mark.parametrize("tiers", [(), (0,), (100,)])
def test_rejects_tiers_that_cannot_fill_a_step(tiers):
    with pytest.raises(ValueError):
        PackingLayout(tiers)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), read_vocabulary(WORD_BPE), 1).isEmpty()
