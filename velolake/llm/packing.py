"""Hierarchical packing of tokenized documents into context windows of several sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from velolake.llm.blocks import arrow_text, text_blocks
from velolake.llm.tokenizing import TextEncoder

_TOKEN_ID_DTYPE = np.dtype("<u4")

_NUMERIC_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset tier step_id worker".split()
)
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingLayout:
    """Window sizes (``tiers``), number of ``workers``, and tokens per worker per training step."""

    tiers: Sequence[int] = (256, 512, 1024, 2048)
    workers: int = 8
    worker_tokens: int = 4096

    def __post_init__(self):
        if min(self.workers, self.worker_tokens, *self.tiers or [0]) < 1:
            raise ValueError("tiers, workers and worker_tokens must all be positive")
        if any(self.worker_tokens % tier for tier in self.tiers):
            raise ValueError("Every tier must divide worker_tokens")

    @property
    def step_tokens(self) -> int:
        """Number of tokens in a full training step, regardless of tier."""
        return self.workers * self.worker_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_json: bytes,
    eos_id: int,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into windows without padding.

    Documents are split at the largest tier size, and each piece is routed to the smallest tier it
    fits in. Tiers are packed from largest to smallest. Each window is filled greedily with the
    longest pieces that fit, from its own tier or a smaller one, and any remaining space is filled
    with the tail of the shortest remaining piece. Windows with the same tier and similar attention
    cost form a step, and are assigned to workers in snake order to balance the load.

    Each partition is packed independently, so there is no shuffle. Only a partition's last window
    and last step may be incomplete. To mix sources within windows, repartition ``docs`` first.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset``, ``tier``, ``step_id``, ``worker``, and the
    token ``ids`` encoded as little-endian uint32.

    A null or empty text produces only ``eos_id``. Every row is packed in full, regardless of id,
    length or duplicates. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(broadcast_tokenizer.value).encode
        first_id = TaskContext.get().partitionId() << 32
        step_ids = count(first_id)
        sequence_ids = count(first_id)
        pool = _PiecePool()

        def flush_pool(max_pending_tokens: int) -> pa.RecordBatch:
            rows = _assign_to_workers(
                _generate_steps(pool, layout, max_pending_tokens),
                layout,
                step_ids,
                sequence_ids,
            )
            return pa.RecordBatch.from_pylist(list(rows), _PIECES_SCHEMA)

        for block in text_blocks(batches):
            pool.add(
                _split_into_pieces(
                    block["doc_id"], encode(block["text"]), eos_id, max(layout.tiers)
                )
            )
            yield flush_pool(max_pending_tokens=layout.step_tokens - 1)
        yield flush_pool(max_pending_tokens=0)

    # Sort so that packing is deterministic if a task is retried after executor loss.
    texts = docs.select("doc_id", arrow_text()).sortWithinPartitions("doc_id", "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per window with its concatenated ``ids`` and the ``lengths`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return pieces.groupBy("step_id", "worker", "tier", "sequence_id").agg(
        sorted_pieces.length.alias("lengths"),
        aggregate(sorted_pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[
            start * _TOKEN_ID_DTYPE.itemsize : end * _TOKEN_ID_DTYPE.itemsize
        ]
        return self._replace(
            start=self.start + start,
            length=len(ids) // _TOKEN_ID_DTYPE.itemsize,
            ids=ids,
        )


_Window = list[_Piece]


def _piece_length(piece: _Piece) -> int:
    return piece.length


class _PiecePool:
    """Buffer of pending pieces, sorted by ascending length so that each tier is contiguous."""

    def __init__(self):
        self.pieces: list[_Piece] = []
        self.tokens = 0

    def add(self, pieces: Iterable[_Piece]) -> None:
        self.pieces = sorted([*self.pieces, *pieces], key=_piece_length)
        self.tokens = sum(map(_piece_length, self.pieces))

    def take_window(self, size: int) -> _Window:
        """Pop pieces totaling ``size`` tokens, or all that remain, splitting at most one piece."""
        window, remaining = [], size
        while remaining and self.pieces:
            n_fitting = bisect_right(self.pieces, remaining, key=_piece_length)
            piece = self.pieces.pop(max(n_fitting - 1, 0))
            if not n_fitting:
                insort(
                    self.pieces,
                    piece.part(0, piece.length - remaining),
                    key=_piece_length,
                )
                piece = piece.part(piece.length - remaining, piece.length)
            window.append(piece)
            remaining -= piece.length
        self.tokens -= size - remaining
        return window


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, max_length: int
) -> Iterator[_Piece]:
    values = token_ids.values.to_numpy().astype(_TOKEN_ID_DTYPE)
    eos_bytes = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()
    for doc_id, (start, end) in zip(
        doc_ids.to_pylist(), pairwise(token_ids.offsets.to_pylist())
    ):
        n_tokens = end - start + 1
        document = _Piece(
            doc_id, n_tokens, 0, n_tokens, values[start:end].tobytes() + eos_bytes
        )
        yield from (
            document.part(i, i + max_length) for i in range(0, n_tokens, max_length)
        )


def _generate_steps(
    pool: _PiecePool, layout: PackingLayout, max_pending_tokens: int
) -> Iterator[tuple[int, list[_Window]]]:
    """Yield each step's tier and windows, leaving at most ``max_pending_tokens`` in the pool."""
    windows_by_tier = defaultdict(list)
    while pool.tokens > max_pending_tokens:
        tier = min(size for size in layout.tiers if size >= pool.pieces[-1].length)
        windows = (pool.take_window(tier) for _ in range(layout.step_tokens // tier))
        windows_by_tier[tier].extend(filter(None, windows))
    for tier, windows in windows_by_tier.items():
        windows.sort(key=lambda window: -sum(piece.length**2 for piece in window))
        batch_size = layout.step_tokens // tier
        yield from (
            (tier, windows[i : i + batch_size])
            for i in range(0, len(windows), batch_size)
        )


def _assign_to_workers(
    steps: Iterable[tuple[int, list[_Window]]],
    layout: PackingLayout,
    step_ids: Iterator[int],
    sequence_ids: Iterator[int],
) -> Iterator[dict]:
    snake_order = [*range(layout.workers), *reversed(range(layout.workers))]
    for tier, windows in steps:
        step = {"tier": tier, "step_id": next(step_ids)}
        for i, window in enumerate(windows):
            worker = snake_order[i % len(snake_order)]
            assignment = {
                **step,
                "worker": worker,
                "sequence_id": next(sequence_ids),
                "offset": 0,
            }
            for piece in window:
                yield piece._asdict() | assignment
                assignment["offset"] += piece.length
