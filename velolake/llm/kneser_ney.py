"""An interpolated modified Kneser-Ney trigram model that stays sharded across the cluster.

Trigram counts are partitioned into shards. Each shard then sends out its partial marginals, one
row per context regardless of frequency, and receives the global sums. Only three small histograms,
used to derive the discounts, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from velolake.functions.aggregates import total
from velolake.llm import parcels
from velolake.llm.blocks import BLOCK_BYTES, Words, arrow_text, sum_by_columns
from velolake.llm.parcels import MESSAGE_SCHEMA, MessageBatch
from velolake.llm.smoothing import HISTOGRAM_BINS, NgramShard, compute_unigram_histogram
from velolake.llm.trigrams import MAX_VOCABULARY_SIZE, Codebook

# The message kinds that make up a model.
_HISTOGRAM, COUNTS, MARGINS = range(3)

SHARD_TOKENS = 750_000

_COUNTS_SCHEMA = f"{MESSAGE_SCHEMA}, tokens bigint, histograms array<bigint>"
_POOLED_SCHEMA = f"{MESSAGE_SCHEMA}, histograms array<bigint>"


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model stored in ``shards`` as one counts and one marginals message per shard.

    ``tokens`` holds each shard's total count. ``histograms`` has one row per n-gram order.
    """

    codebook: Codebook
    shards: DataFrame
    tokens: np.ndarray
    histograms: np.ndarray

    @classmethod
    def fit(
        cls,
        train_docs: DataFrame,
        max_vocabulary_size: int = MAX_VOCABULARY_SIZE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TrigramModel":
        """Fit on every n-gram in the full ``text`` of every row, without pruning words or counts.

        Words are lowercased and stripped of one punctuation mark at each end.
        ``max_vocabulary_size`` and ``shard_tokens`` affect only storage, not predictions.
        """
        texts = train_docs.select(arrow_text())
        codebook = Codebook.of(texts, max_vocabulary_size, shard_tokens)
        shuffle_and_apply = partial(parcels.by_address, tasks=codebook.shards)

        def count_trigrams(
            block_id: int, block: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            trigrams = codebook.trigrams(Words.between_spaces(block["text"]))
            yield parcels.split(
                codebook.shard_of(*trigrams[:2]), COUNTS, block_id, *trigrams
            )

        # A shard with no trigrams must still serve lookups for the words routed to it.
        placeholders = parcels.make_empty_messages(
            texts.sparkSession, codebook.shards, COUNTS, columns=4
        )
        partial_counts = parcels.map_blocks_to_messages(
            texts, count_trigrams, BLOCK_BYTES
        ).union(placeholders)
        counts = parcels.materialize_and_release_shuffle(
            shuffle_and_apply(
                partial_counts, partial(_merge_shard_counts, codebook), _COUNTS_SCHEMA
            )
        )
        partial_marginals = counts.mapInArrow(
            partial(_emit_partial_marginals, codebook), MESSAGE_SCHEMA
        )
        marginals = parcels.materialize_and_release_shuffle(
            shuffle_and_apply(
                shuffle_and_apply(
                    partial_marginals, _aggregate_marginals, MESSAGE_SCHEMA
                ),
                _gather_shard_marginals,
                _POOLED_SCHEMA,
            )
        )
        return cls(
            codebook,
            counts.drop("tokens").union(marginals).drop("histograms"),
            counts.select("address", "tokens")
            .toArrow()
            .sort_by("address")["tokens"]
            .to_numpy(),
            np.vstack([_sum_histograms(marginals, 1), _sum_histograms(counts, 2)]),
        )

    @property
    def sizes(self) -> list[int]:
        """The numbers of distinct unigrams, bigrams and trigrams; end-of-text counts as a word."""
        return self.histograms.sum(axis=1).tolist()


def _merge_shard_counts(
    codebook: Codebook, address: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-block trigram counts for one shard."""
    merged = [np.empty(0, np.uint64)] * 4
    for batch in arrivals:
        *ids, counts = map(np.append, merged, batch.rows()[1:])
        merged = sum_by_columns(ids, counts)
    histograms = NgramShard(merged, codebook.numbers_in(address)).histograms()
    yield (
        parcels.make_message(address, COUNTS, address, *merged)
        .append_column("tokens", pa.array([int(merged[-1].sum())]))
        .append_column("histograms", pa.array([histograms.ravel()]))
    )


def _emit_partial_marginals(
    codebook: Codebook, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each shard's partial marginals to the reducers, range-partitioned by key."""
    for batch in batches:
        for address, payload in zip(batch["address"].to_pylist(), batch["payload"]):
            shard = NgramShard(
                parcels.unpack(payload.as_py()), codebook.numbers_in(address)
            )
            keys, *partial_sums = shard.own_margins()
            reducer_ids = (keys >> 32) * codebook.shards >> 32
            yield parcels.split(reducer_ids, MARGINS, address, keys, *partial_sums)


def _aggregate_marginals(
    address: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum partial marginals by key and return the totals to each shard in its original row order."""
    senders, keys, *partial_sums = map(
        np.concatenate, zip(*map(MessageBatch.rows, arrivals))
    )
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = [np.bincount(inverse, column).astype(np.uint64) for column in partial_sums]
    yield parcels.make_message(
        address, _HISTOGRAM, address, compute_unigram_histogram(unique_keys, sums[0])
    )
    yield parcels.split(
        senders,
        MARGINS,
        address,
        *_with_row_numbers([column[inverse] for column in sums]),
    )


def _gather_shard_marginals(
    address: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine a shard's marginals into one message. Sorting by reducer also sorts them by key."""
    responses, histogram = [], [0] * HISTOGRAM_BINS
    for batch in arrivals:
        if batch.kind == _HISTOGRAM:
            histogram = batch.rows()[1].tolist()
        else:
            responses.append(batch.rows())
    reducer_ids, _, *sums = map(np.concatenate, zip(*responses))
    order = np.argsort(reducer_ids, kind="stable")
    marginals = parcels.make_message(
        address,
        MARGINS,
        address,
        *_with_row_numbers([column[order] for column in sums]),
    )
    yield marginals.append_column("histograms", pa.array([histogram]))


def _with_row_numbers(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Prepend row numbers to ``columns``, since rows compress well only when sorted."""
    return [np.arange(len(columns[0])), *columns]


def _sum_histograms(df: DataFrame, num_orders: int) -> np.ndarray:
    bin_sums = (total(get("histograms", i)) for i in range(num_orders * HISTOGRAM_BINS))
    return np.reshape(list(df.agg(*bin_sums).first()), (num_orders, HISTOGRAM_BINS))
