"""Per-document word shingle sets, reduced to the shingles shared with other documents.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one
weighted *atom*. A duplicated passage becomes one atom regardless of its length, and intersection
sizes remain exact: each is the total weight of the common atoms.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from velolake.llm import parcels
from velolake.llm.blocks import (
    BLOCK_BYTES,
    Words,
    arrow_text,
    splitmix64,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from velolake.llm.columns import document_key
from velolake.llm.parcels import MESSAGE_SCHEMA, MessageBatch

_MANIFEST, _HOLDERS, _SHINGLES, _ATOMS = range(4)

_SHINGLE_SETS_SCHEMA = """
    document struct<doc_id: bigint, text_hash: bigint>, size bigint,
    set_id struct<high: bigint, low: bigint>,
    atoms array<struct<atom: bigint, documents: bigint, weight: bigint>>
"""


def build_shingle_sets(
    docs: DataFrame, width: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``document``, shingle set ``size`` and ``set_id``, and shared ``atoms``.

    The set contains the distinct runs of ``width`` words, with A-Z lower-cased. A shorter text has
    one shingle, and a text without words has none. Shingles are compared by 64-bit hash. Each atom
    carries its ``weight`` and its corpus-wide document frequency, ``documents``.

    Each block emits a shingle once, tagged with its block-local posting list. This bounds skew:
    even a shingle in a billion documents sends at most one record per block to its shard.
    """
    texts = docs.select(document_key().alias("document"), arrow_text())
    n_shards = parcels.estimate_block_count(texts, block_bytes)

    def emit_messages(block_id: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, doc_indices = _build_postings(block["text"], width)
        manifest = _build_manifest(block["document"], shingles, doc_indices)
        yield parcels.make_manifest_message(
            block_id % n_shards, _MANIFEST, block_id, manifest
        )

        offsets = run_offsets(shingles)
        tags, posting_lists = _group_posting_lists(doc_indices, offsets, len(block))
        yield parcels.make_message(
            block_id % n_shards, _HOLDERS, block_id, *posting_lists
        )

        distinct_shingles = shingles[offsets[:-1]]
        shard_ids = (distinct_shingles >> 32) * n_shards >> 32
        yield parcels.split(
            shard_ids, _SHINGLES, block_id, distinct_shingles, tags, np.diff(offsets)
        )

    messages = parcels.map_blocks_to_messages(texts, emit_messages, block_bytes)
    replies = parcels.by_address(messages, _find_atoms, MESSAGE_SCHEMA, n_shards)
    return parcels.by_address(replies, _collect_atoms, _SHINGLE_SETS_SCHEMA, n_shards)


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, document index) pairs as parallel arrays."""
    shingles, doc_indices = _hash_shingles(
        Words.between_spaces(pc.ascii_lower(texts)), width
    )
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    run_starts = run_offsets(shingles, doc_indices)[:-1]
    return shingles[run_starts], doc_indices[run_starts]


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of every shingle, in text order."""
    word_bytes = words.vocabulary.cast(pa.binary())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes.to_pylist()), np.uint64
    )
    pa.default_memory_pool().release_unused()
    # Zero-pad each text so that one shorter than the width still yields a single shingle.
    hashes = padded = np.insert(
        word_hashes[words.index], np.repeat(words.offsets[1:], width), 0
    )
    for step in range(1, width):
        hashes = splitmix64(hashes[:-1]) + padded[step:]

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    mask_run_lengths = np.column_stack([counts, words.lengths + width - counts]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(counts)), mask_run_lengths)
    return hashes[is_valid[: len(hashes)]], np.repeat(
        np.arange(len(counts), dtype=np.int32), counts
    )


def _build_manifest(
    documents: pa.Array, shingles: np.ndarray, doc_indices: np.ndarray
) -> pa.RecordBatch:
    set_hashes = np.zeros((2, len(documents)), np.uint64)
    np.add.at(set_hashes[0], doc_indices, splitmix64(shingles))
    np.add.at(set_hashes[1], doc_indices, splitmix64(~shingles))
    return pa.record_batch(
        {
            "document": documents,
            "size": np.bincount(doc_indices, minlength=len(documents)),
            "set_id": pa.StructArray.from_arrays(
                list(set_hashes.view(np.int64)), ["high", "low"]
            ),
        }
    )


def _group_posting_lists(
    doc_indices: np.ndarray, offsets: np.ndarray, n_docs: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Deduplicate posting lists, returning a tag per shingle and the (tag, document index) pairs.

    A single-document list is tagged with that document's index; longer lists are numbered from
    ``n_docs``.
    """
    tags = doc_indices[offsets[:-1]]
    counts = np.diff(offsets)
    shared = np.flatnonzero(counts > 1)
    signatures = segment_sums(splitmix64(doc_indices), offsets)[shared]
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    tags[shared] = n_docs + group_ids

    is_representative = np.zeros(len(tags), bool)
    is_representative[shared[first_indices]] = True
    singletons = np.arange(n_docs)
    posting_mask = np.repeat(is_representative, counts)
    posting_tags = np.repeat(tags, counts)[posting_mask]
    return tags, (
        np.append(singletons, posting_tags),
        np.append(singletons, doc_indices[posting_mask]),
    )


def _find_atoms(
    shard: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each block the atoms for its posting lists. An atom id hashes all its posting lists."""
    shingle_batches = []
    for batch in arrivals:
        if batch.kind == _SHINGLES:
            shingle_batches.append(batch.rows())
        else:
            yield batch.returned()
    if not shingle_batches:
        return

    block_ids, shingles, tags, counts = map(np.concatenate, zip(*shingle_batches))
    shingle_batches.clear()
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    doc_freqs = segment_sums(counts[order], offsets)
    order = order[np.repeat(doc_freqs > 1, np.diff(offsets))]
    block_counts = np.diff(offsets)[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    block_ids, tags = block_ids[order], tags[order]
    atoms = np.repeat(
        segment_sums(
            splitmix64(splitmix64(block_ids) + tags), lengths_to_offsets(block_counts)
        ),
        block_counts,
    )

    order = np.lexsort((atoms, tags, block_ids))
    offsets = run_offsets(block_ids[order], atoms[order])
    rows = order[offsets[:-1]]
    columns = (
        tags[rows],
        atoms[rows],
        np.repeat(doc_freqs, block_counts)[rows],
        np.diff(offsets),
    )
    yield parcels.split(block_ids[rows], _ATOMS, shard, *columns)


def _collect_atoms(
    _: int, arrivals: Iterator[MessageBatch]
) -> Iterator[pa.RecordBatch]:
    def to_pandas(batches: Iterable[MessageBatch], *names: str) -> pd.DataFrame:
        payloads = (batch.rows()[1:] for batch in batches)
        values = np.concatenate(
            [np.empty((len(names), 0), np.uint64), *payloads], axis=1
        )
        return pd.DataFrame(dict(zip(names, values.astype(np.int64))))

    manifest = next(arrivals).documents()
    posting_lists = to_pandas([next(arrivals)], "tag", "place")
    doc_atoms = (
        to_pandas(arrivals, "tag", "atom", "documents", "weight")
        .groupby(["tag", "atom", "documents"], as_index=False)
        .sum()
        .merge(posting_lists, on="tag")
        .sort_values("place", kind="stable")
    )
    fields = ["atom", "documents", "weight"]
    atoms = pa.StructArray.from_arrays(
        [doc_atoms[name].to_numpy() for name in fields], fields
    )
    offsets = lengths_to_offsets(
        np.bincount(doc_atoms["place"], minlength=len(manifest))
    )
    yield manifest.append_column("atoms", pa.ListArray.from_arrays(offsets, atoms))
