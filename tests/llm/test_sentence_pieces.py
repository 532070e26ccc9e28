"""Test the Viterbi encoder against SentencePiece and brute-force search, and check round trips."""

import math
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import documents, sort_rows, edge_case_rows, generate_text
from tests.support.compare import collect_sorted_rows
from velolake.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from velolake.llm.vocabularies import read_vocabulary
from velolake.sources.files import create_literal_df


@pytest.fixture(scope="module")
def model():
    return read_vocabulary("piece_bpe_32k.model")


def unigram_model(scores):
    """Serialize a unigram model containing ``<unk>`` and the synthetic pieces in ``scores``."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in scores.items()
    )


@pytest.mark.parametrize("further", [[], ["a▁b", "▁c▁"]], ids=["words", "phrases"])
def test_unigram_token_ids_match_sentencepiece(further):
    rng = random.Random(0)
    pieces = "▁ a b c ▁a ▁b ab bc ca abc ▁abc cab bca".split() + further
    model = unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    texts = ["".join(rng.choices("aabbcc  é", k=length)) for length in range(40)]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_bpe_encoding_minimizes_cost_without_inflating_token_count(model):
    processor = SentencePieceProcessor(model_proto=model)

    @cache
    def min_cost(suffix):
        splits = (
            (end, processor.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        )
        return min(
            (
                math.log(token_id + 1) + min_cost(suffix[end:])
                for end, token_id in splits
                if token_id
            ),
            default=0,
        )

    texts = [generate_text(seed, 8) for seed in range(40)] + ["an   indented    line"]
    actual = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    costs = [sum(math.log(token_id + 1) for token_id in ids) for ids in actual]
    assert costs == pytest.approx(
        [min_cost(processor.normalize(text)) for text in texts]
    )
    assert sum(map(len, actual)) <= 1.02 * sum(map(len, processor.encode(texts)))


def test_round_trip_is_lossless(spark, model):
    encoded_df = encode_documents(documents(spark, edge_case_rows()), model)
    assert encoded_df.filter("NOT round_trip").isEmpty()
    expected = sort_rows((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert collect_sorted_rows(decode_documents(encoded_df, model)) == expected


def test_batch_of_empty_texts_encodes_to_no_tokens(model):
    assert PieceCodec(model).encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_decoding_handles_null_control_and_invalid_ids(spark, model):
    invalid_byte_id = SentencePieceProcessor(model_proto=model).piece_to_id("<0xFF>")
    rows = [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [invalid_byte_id])]
    decoded_df = decode_documents(
        create_literal_df(spark, rows, "doc_id bigint, ids array<int>"), model
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, ""), (3, "⁇  ⁇ "), (4, "�")]


def test_empty_input_returns_no_rows(spark, model):
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()
