"""Compute document perplexity by joining trigrams against a sharded language model.

Each text block sends its trigrams as requests to the model shards, and each shard responds with one
surprisal sum per text. Hot shards are replicated to spread the load.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from velolake.llm import parcels
from velolake.llm.blocks import (
    BLOCK_BYTES,
    Words,
    arrow_text,
    lengths_to_offsets,
    run_offsets,
    sum_by_key,
)
from velolake.llm.kneser_ney import MARGINS, TrigramModel
from velolake.llm.parcels import MESSAGE_SCHEMA, MessageBatch
from velolake.llm.smoothing import NgramShard
from velolake.llm.trigrams import Codebook

# Numbered after the model's message kinds, so that the model data is received first.
_MANIFEST, _QUESTIONS, _ANSWERS = range(MARGINS + 1, MARGINS + 4)

# Sum surprisals as fixed-point integers, so that results do not depend on summation order.
_UNITS_PER_NAT = 4096

_SCORES_SCHEMA = "doc_id bigint, lang string, n_words bigint, perplexity double"


def compute_perplexities(
    docs: DataFrame,
    model: TrigramModel,
    block_bytes: int = BLOCK_BYTES,
    passes: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and the full-text ``perplexity`` for each row.

    The end-of-text marker is scored as a word, so null and empty texts also have a perplexity.

    Rows are hashed into ``passes`` buckets that are scored sequentially. More passes reduce peak
    shuffle disk usage, but each rereads ``docs`` and the model. The result is unaffected.
    """
    if passes < 1:
        raise ValueError("passes must be positive")
    texts = docs.select(
        col("doc_id").cast("bigint"), col("lang").cast("string"), arrow_text()
    )
    n_blocks = parcels.estimate_block_count(texts, block_bytes * passes)
    shard_loads = n_blocks * (model.tokens + 1) / (model.tokens + 1).sum()
    # Each replica handles about two blocks' worth of requests.
    replica_offsets = lengths_to_offsets(np.maximum(1, np.rint(shard_loads / 2)))
    join = _CountJoin(model.codebook, model.histograms, replica_offsets)

    def score_bucket(bucket: int) -> DataFrame:
        bucket_texts = texts.filter(pmod(xxhash64("doc_id"), lit(passes)) == bucket)
        requests = parcels.map_blocks_to_messages(bucket_texts, join.ask, block_bytes)
        replicas = model.shards.mapInArrow(join.copy, MESSAGE_SCHEMA)
        responses = parcels.by_address(
            requests.union(replicas), join.answer, MESSAGE_SCHEMA, join.addresses
        )
        return parcels.materialize_and_release_shuffle(
            parcels.by_address(
                responses, _aggregate_perplexities, _SCORES_SCHEMA, n_blocks
            )
        )

    return reduce(DataFrame.unionByName, map(score_bucket, range(passes)))


@dataclass(frozen=True)
class _CountJoin:
    """Executor-side join logic.

    The replicas of shard n have addresses in ``range(first_copies[n], first_copies[n + 1])``.
    """

    codebook: Codebook
    histograms: np.ndarray
    first_copies: np.ndarray

    @property
    def addresses(self) -> int:
        return int(self.first_copies[-1])

    def ask(self, block_id: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each text's distinct trigrams with text index and count, then the manifest."""
        words = Words.between_spaces(block["text"])
        text_indices = np.repeat(
            np.arange(len(block), dtype=np.uint64), words.lengths + 1
        )
        columns = self.codebook.trigrams(words, text_indices)
        replica_by_shard = self.first_copies[:-1] + block_id % np.diff(
            self.first_copies
        )
        yield parcels.split(
            replica_by_shard[self.codebook.shard_of(*columns[:2])],
            _QUESTIONS,
            block_id,
            *columns
        )
        documents = block.drop_columns("text").append_column(
            "n_words", pa.array(words.lengths)
        )
        yield parcels.make_manifest_message(
            replica_by_shard[block_id % len(replica_by_shard)],
            _MANIFEST,
            block_id,
            documents,
        )

    def copy(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each shard's counts and marginals to all of its replica addresses."""
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            shard_id = message["address"][0].as_py()
            for address in range(
                self.first_copies[shard_id], self.first_copies[shard_id + 1]
            ):
                yield message.set_column(0, "address", pa.array([address]))

    def answer(
        self, address: int, arrivals: Iterator[MessageBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id = int(np.searchsorted(self.first_copies, address, "right")) - 1
        shard = NgramShard(
            next(arrivals).rows()[1:], self.codebook.numbers_in(shard_id)
        )
        terms = shard.terms(next(arrivals).rows()[2:], self.histograms)
        for batch in arrivals:
            if batch.kind == _MANIFEST:
                yield batch.returned()
                continue
            block_ids, *word_ids, text_indices, counts = batch.rows()
            surprisals = np.rint(_UNITS_PER_NAT * terms.surprisals(*word_ids)).astype(
                np.int64
            )
            yield _sum_surprisals_by_text(
                address, block_ids, text_indices, surprisals * counts.view(np.int64)
            )


def _sum_surprisals_by_text(
    address: int,
    block_ids: np.ndarray,
    text_indices: np.ndarray,
    surprisals: np.ndarray,
) -> pa.RecordBatch:
    """Build one response per block with its per-text sums. A block's rows must be contiguous."""
    offsets = run_offsets(block_ids)
    run_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    text_keys, sums = sum_by_key(run_indices << 16 | text_indices, surprisals)
    reply_addresses = block_ids[offsets[text_keys >> 16]]
    return parcels.split(
        reply_addresses, _ANSWERS, address, text_keys.astype(np.uint16), sums
    )


def _aggregate_perplexities(
    _: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    documents = next(arrivals).documents()
    surprisals = np.zeros(len(documents), np.int64)
    for batch in arrivals:
        _, text_indices, sums = batch.rows()
        np.add.at(surprisals, text_indices, sums.view(np.int64))
    mean_surprisals = (
        surprisals / _UNITS_PER_NAT / (documents["n_words"].to_numpy() + 1)
    )
    yield documents.append_column("perplexity", pa.array(np.exp(mean_surprisals)))
