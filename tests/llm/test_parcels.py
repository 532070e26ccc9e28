"""Test text blocks, word indexes and the message codec."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import edge_case_rows, split_words
from velolake.llm.blocks import (
    BLOCK_ROWS,
    ID_LIST_TYPE,
    WordCache,
    Words,
    sum_by_columns,
    text_blocks,
)
from velolake.llm.parcels import MessageBatch, compress_columns, split, unpack

TEXTS = [text or "" for _, text in edge_case_rows()]


@pytest.mark.parametrize("rows", [0, 1, 5_000])
@pytest.mark.parametrize("is_sorted", [True, False])
def test_column_compression_round_trips(rows, is_sorted):
    rng = np.random.default_rng(0)
    columns = np.stack(
        [rng.integers(0, high, rows, np.uint64) for high in (3, 300, 2**64, 1)]
    )
    if is_sorted:
        columns = columns[:, np.lexsort(columns[::-1])]
    assert np.array_equal(unpack(compress_columns(*columns)), columns)


def test_wide_outliers_add_only_their_high_bytes_to_compressed_size():
    rng = np.random.default_rng(0)
    row_ids = np.arange(10_000)
    narrow = rng.integers(0, 2**16, 10_000, np.uint64)
    mixed = np.where(row_ids % 10, narrow, rng.integers(0, 2**40, 10_000, np.uint64))
    assert np.array_equal(unpack(compress_columns(row_ids, mixed))[1], mixed)
    assert (
        len(compress_columns(row_ids, mixed))
        < len(compress_columns(row_ids, narrow)) + 3_200
    )


def test_sum_by_columns_handles_keys_wider_than_64_bits():
    rng = np.random.default_rng(0)
    columns = rng.choice(rng.integers(0, 2**64, 6, np.uint64), (3, 2_000))
    expected_keys, counts = np.unique(columns, axis=1, return_counts=True)
    *actual_keys, sums = sum_by_columns(list(columns), np.ones(2_000, np.int64))
    assert np.array_equal(actual_keys, expected_keys) and np.array_equal(sums, counts)


@pytest.mark.parametrize(("shards", "is_plain"), [(3, False), (3_000, True)])
def test_rows_round_trip_through_compressed_and_plain_messages(shards, is_plain):
    values = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    messages = split(values % shards, 0, 7, values % shards, values)
    senders, addresses, received = MessageBatch(0, 0, messages).rows()
    assert set(messages["is_plain"].to_pylist()) == {is_plain} and set(senders) == {7}
    assert messages["address"].to_pylist() == sorted(set(addresses))
    assert received.tolist() == sorted(
        values.tolist(), key=lambda value: value % shards
    )


def test_block_boundaries_are_independent_of_batch_size():
    def collect_blocks(batch_size):
        batches = pa.table({"text": TEXTS}).to_batches(batch_size)
        return [
            block["text"].to_pylist() for block in text_blocks(batches, block_bytes=500)
        ]

    assert collect_blocks(1) == collect_blocks(4) == collect_blocks(100)
    assert len(collect_blocks(1)) > 3 and sum(collect_blocks(1), []) == TEXTS


def test_blocks_of_empty_texts_respect_row_limit():
    batches = pa.table({"text": [""] * (3 * BLOCK_ROWS)}).to_batches()
    assert max(map(len, text_blocks(batches))) <= BLOCK_ROWS


def test_word_cache_overflow_does_not_change_ids():
    cache = WordCache(
        lambda words: pa.array([[len(word), 0] for word in words], ID_LIST_TYPE), 3
    )
    for text in TEXTS:
        expected = [
            token_id for word in split_words(text) for token_id in (len(word), 0)
        ]
        assert cache.ids_of(Words.between_spaces(pa.array([text]))).to_pylist() == [
            expected
        ]
