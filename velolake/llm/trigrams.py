"""Integer encoding and shard assignment for word trigrams.

Every word maps to an id. The most frequent words get small sequential ids, which are cheap to
shuffle, and the rest are hashed, so the full vocabulary is never collected. A trigram is stored as
(middle, last, first) and sharded by its trailing bigram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, length, when

from velolake.functions.aggregates import total
from velolake.llm.blocks import (
    Words,
    splitmix64,
    lengths_to_offsets,
    sum_by_columns,
    text_blocks,
)
from velolake.llm.parcels import materialize_and_release_shuffle

BEGIN, END, _FIRST_WORD = range(3)

# With a billion distinct words, about one in a thousand would have a hash collision.
ID_BITS = 40

_FIRST_HASHED_ID = 2**16
MAX_VOCABULARY_SIZE = _FIRST_HASHED_ID - _FIRST_WORD

# Longer words are always hashed, which also bounds the codebook's size in bytes.
_MAX_VOCABULARY_WORD_LENGTH = 100


@dataclass(frozen=True)
class Codebook:
    """A vocabulary of frequent ``words`` and the mapping of middle words to ``shards``.

    Vocabulary words occupy a key space that is range-partitioned into equal shards. Id n covers
    ``starts[n]`` up to ``starts[n + 1]``, a range proportional to its frequency, so a frequent
    word spans many shards.
    """

    words: pa.Array
    starts: np.ndarray
    shards: int

    @classmethod
    def of(
        cls, texts: DataFrame, numbered_words: int, tokens_per_shard: int
    ) -> "Codebook":
        """Build a codebook of the top ``numbered_words`` words, sharded by ``tokens_per_shard``."""
        if not 0 < numbered_words <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"numbered_words must lie between 1 and {MAX_VOCABULARY_SIZE}"
            )
        partial_counts = texts.mapInArrow(_count_words, "word string, uses bigint")
        counts = materialize_and_release_shuffle(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        num_tokens, num_texts = counts.agg(
            total(col("uses")), total(when(isnull("word"), col("uses")))
        ).first()
        short_words = counts.filter(length("word") <= _MAX_VOCABULARY_WORD_LENGTH)
        top_words = (
            short_words.orderBy(desc("uses"), "word").limit(numbered_words).toArrow()
        )

        middle_counts = np.concatenate([[num_texts, 0], top_words["uses"].to_numpy()])
        words = pa.array(top_words["word"].to_pylist(), pa.string())
        return cls(
            words,
            lengths_to_offsets(middle_counts + 1).astype(np.uint64),
            num_tokens // tokens_per_shard + 1,
        )

    def shard_of(self, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each bigram's shard. Bigrams with the same hashed middle word share a shard."""
        in_vocabulary = middle < _FIRST_HASHED_ID
        word_ids = (middle * in_vocabulary).view(np.int64)
        positions = (
            self.starts[word_ids] + splitmix64(last) % np.diff(self.starts)[word_ids]
        )
        return np.where(
            in_vocabulary, positions // self._stride, middle % self.shards
        ).view(np.int64)

    def numbers_in(self, shard: int) -> np.ndarray:
        """Return the ids of the vocabulary words whose key ranges overlap ``shard``."""
        low = shard * self._stride
        high = (shard + 1) * self._stride
        return np.flatnonzero((self.starts[1:] > low) & (self.starts[:-1] < high)).view(
            np.uint64
        )

    def trigrams(self, words: Words, *tags: np.ndarray) -> list[np.ndarray]:
        """Count distinct trigram and tag rows; return sorted (middle, last, first, *tags, count).

        One trigram ends at each word and at the end of each text. Each array in ``tags`` has one
        value per trigram.
        """
        ids, ranks = np.unique(self._ids(words.vocabulary), return_inverse=True)
        ids = np.insert(ids, 0, [BEGIN, END])
        tokens = (ranks + _FIRST_WORD).view(np.uint64)[words.index]
        middle = np.insert(tokens, words.offsets[:-1], BEGIN)
        last = np.insert(tokens, words.offsets[1:], END)
        first = np.where(middle == BEGIN, middle, np.roll(middle, 1))
        grouped = sum_by_columns([middle, last, first, *tags], np.ones_like(middle))
        return [*(ids[column.view(np.int64)] for column in grouped[:3]), *grouped[3:]]

    @property
    def _stride(self) -> int:
        return int(self.starts[-1]) // self.shards + 1

    def _ids(self, vocabulary: pa.Array) -> np.ndarray:
        normalized = _normalize_words(vocabulary)
        indices = pc.index_in(normalized, self.words)
        oov_words = (
            normalized.filter(indices.is_null())
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, oov_words), np.uint64)
        ids = indices.fill_null(0).to_numpy().astype(np.uint64) + _FIRST_WORD
        ids[np.array(indices.is_null())] = _FIRST_HASHED_ID + hashes % (
            2**ID_BITS - _FIRST_HASHED_ID
        )
        return ids


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r'^["(]|[.,;:!?")]$', "")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each block. The row with a null word holds the number of texts."""
    for block in text_blocks(batches):
        words = Words.between_spaces(block["text"])
        normalized = _normalize_words(words.vocabulary)
        yield pa.record_batch({"word": normalized, "uses": words.counts})
        yield pa.record_batch(
            {"word": pa.nulls(1, normalized.type), "uses": [len(block)]}
        )
