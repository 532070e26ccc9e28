"""Shuffle n-grams as compressed messages (parcels), one row per text block and n-gram shard.

A corpus has as many n-grams as words, so one Spark row per n-gram would be several times the size
of the text. Sorted and delta-encoded, they take a few bytes each. Texts are identified by their
index within a block, so each block also sends a document manifest that is returned with the
responses.

Messages get smaller as the shard count grows. When they are too small to benefit from compression,
they are sliced from one uncompressed table instead, so an n-gram never costs more than it would as
a separate row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, pmod

from velolake.functions.aggregates import total
from velolake.llm.blocks import lengths_to_offsets, run_offsets, text_blocks
from velolake.session import materialize, get_shuffle_partitions

MESSAGE_SCHEMA = """
    address bigint, kind bigint, sender bigint, rows bigint, is_plain boolean, payload binary
"""

_VALUE_DTYPE = np.dtype("<u8")
_NARROW_BYTES = 2
_MIN_ROWS_TO_COMPRESS = 64
_MESSAGE_BATCH_ROWS = 2**19

# A prime, so that block ids are well distributed for any partition count.
_BLOCKS_PER_TASK = 1_000_003

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MessageBatch(NamedTuple):
    """Messages with the same ``address`` and ``kind``, batched at roughly 500,000 payload rows."""

    address: int
    kind: int
    parcels: pa.RecordBatch

    def rows(self) -> list[np.ndarray]:
        """Decode the payloads into a sender column followed by the data columns."""
        payloads = self.parcels["payload"].to_pylist()
        row_counts = self.parcels["rows"].to_numpy()
        if self.parcels["is_plain"][0].as_py():
            columns = (
                np.frombuffer(b"".join(payloads), _VALUE_DTYPE)
                .reshape(row_counts.sum(), -1)
                .T
            )
        else:
            columns = map(np.concatenate, zip(*map(unpack, payloads)))
        return [np.repeat(self.parcels["sender"].to_numpy(), row_counts), *columns]

    def documents(self) -> pa.RecordBatch:
        """Deserialize the document batch written by ``make_manifest_message``."""
        return pa.ipc.open_stream(self.parcels["payload"][0].as_py()).read_next_batch()

    def returned(self) -> pa.RecordBatch:
        """Return the messages readdressed to their senders."""
        return self.parcels.set_column(0, "address", self.parcels["sender"])


def estimate_block_count(texts: DataFrame, block_bytes: int) -> int:
    """Estimate the number of blocks in ``texts``, used to choose shard and task counts."""
    (total_bytes,) = texts.agg(total(octet_length("text"))).first()
    return total_bytes // block_bytes + 1


def map_blocks_to_messages(
    texts: DataFrame,
    build_messages: Callable[[int, pa.RecordBatch], Iterable[pa.RecordBatch]],
    block_bytes: int,
) -> DataFrame:
    """Call ``build_messages(block_id, block)`` on each text block and return the messages.

    Partitions are sorted first, so block ids and row indices are deterministic if a task is
    retried after executor loss.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, block in enumerate(
            text_blocks(batches, block_bytes), first_block_id
        ):
            yield from build_messages(block_id, block)

    other_columns = [name for name in texts.columns if name != "text"]
    return texts.sortWithinPartitions(*other_columns, "text").mapInArrow(
        map_partition, MESSAGE_SCHEMA
    )


def by_address(
    parcels: DataFrame,
    handle: Callable[[int, Iterator[MessageBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    tasks: int,
) -> DataFrame:
    """Shuffle ``parcels`` by address and stream each group through ``handle``, ordered by kind.

    Uses ``tasks`` partitions, capped at the session's shuffle partition count.
    """
    sort_columns = ("address", "kind", "is_plain")
    tasks = min(tasks, get_shuffle_partitions(parcels.sparkSession))

    def split_batch(batch: pa.RecordBatch) -> Iterator[MessageBatch]:
        addresses, kinds, is_plain = (np.asarray(batch[name]) for name in sort_columns)
        chunk_ids = (
            lengths_to_offsets(batch["rows"].to_numpy())[:-1] // _MESSAGE_BATCH_ROWS
        )
        for start, end in pairwise(run_offsets(addresses, kinds, is_plain, chunk_ids)):
            yield MessageBatch(
                int(addresses[start]), int(kinds[start]), batch[start:end]
            )

    def dispatch_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        message_batches = chain.from_iterable(map(split_batch, batches))
        for address, group in groupby(message_batches, lambda batch: batch.address):
            yield from handle(address, group)

    return (
        parcels.repartitionById(tasks, pmod("address", lit(tasks)).cast("int"))
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(dispatch_messages, schema)
    )


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_manifest_message(
    address: int, kind: int, sender: int, documents: pa.RecordBatch
) -> pa.RecordBatch:
    """Build a message with the ``documents`` metadata needed to process a block's responses."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_batch(documents)
    return _to_record_batch(
        [address], kind, sender, [len(documents)], [sink.getvalue().to_pybytes()]
    )


def make_empty_messages(
    spark: SparkSession, n_addresses: int, kind: int, columns: int
) -> DataFrame:
    """Build an empty message for each address, so that the handler runs for all of them."""
    payload = compress_columns(*np.empty((columns, 0), _VALUE_DTYPE))
    header = {"address": col("id"), "kind": lit(kind), "sender": lit(0), "rows": lit(0)}
    return spark.range(
        0, n_addresses, 1, min(n_addresses, get_shuffle_partitions(spark))
    ).select(
        *(value.cast("bigint").alias(name) for name, value in header.items()),
        lit(False).alias("is_plain"),
        lit(payload).alias("payload"),
    )


def make_message(
    address: int, kind: int, sender: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build a single message containing all rows of ``columns``."""
    return _to_record_batch(
        [address], kind, sender, [len(columns[0])], [compress_columns(*columns)]
    )


def split(
    addresses: np.ndarray, kind: int, sender: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Split the rows of ``columns`` into one message per address, preserving row order."""
    sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    offsets = run_offsets(sort_keys[order])
    unique_addresses = sort_keys[order[offsets[:-1]]]
    if len(order) >= _MIN_ROWS_TO_COMPRESS * len(unique_addresses):
        groups = (order[start:end] for start, end in pairwise(offsets))
        compressed_payloads = [
            compress_columns(*(column[rows] for column in columns)) for rows in groups
        ]
        return _to_record_batch(
            unique_addresses, kind, sender, np.diff(offsets), compressed_payloads
        )
    table = np.column_stack([column[order].astype(_VALUE_DTYPE) for column in columns])
    byte_offsets = (offsets * len(columns) * _VALUE_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(table)]
    plain_payloads = pa.Array.from_buffers(pa.binary(), len(unique_addresses), buffers)
    return _to_record_batch(
        unique_addresses, kind, sender, np.diff(offsets), plain_payloads, is_plain=True
    )


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of unsigned integers. Sorted rows compress best.

    A value is delta-encoded against the previous row when all columns to its left match that row.
    Each byte plane of each column is then compressed separately. The high planes include only the
    values large enough to need them.
    """
    same_prefix = np.arange(len(columns[0])) > 0
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    widths = []
    chunks = [compressor.compress(len(same_prefix).to_bytes(_VALUE_DTYPE.itemsize))]
    for column in columns:
        encoded = values = column.astype(_VALUE_DTYPE, order="C", copy=False)
        if same_prefix.any():
            deltas = np.diff(values, prepend=np.uint64(0))
            encoded = np.where(same_prefix, deltas, values)
            same_prefix &= deltas == 0
        widths.append(max(1, (int(encoded.max(initial=0)).bit_length() + 7) // 8))
        for plane in _to_byte_planes(encoded, widths[-1]):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes([len(widths), *widths]), *chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a ``compress_columns`` payload into uint64 columns."""
    widths = payload[1 : 1 + payload[0]]
    body = payload[1 + payload[0] :]
    stream = BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(body))
    n_rows = int.from_bytes(stream.read(_VALUE_DTYPE.itemsize))
    same_prefix, columns = np.arange(n_rows) > 0, []
    for width in widths:
        encoded = _from_byte_planes(stream, n_rows, width)
        if not same_prefix.any():
            columns.append(encoded)
            continue
        running_totals = np.cumsum(encoded)
        run_starts = np.flatnonzero(~same_prefix)
        prior_totals = np.repeat(
            running_totals[run_starts] - encoded[run_starts],
            np.diff(run_starts, append=n_rows),
        )
        columns.append(running_totals - prior_totals)
        same_prefix &= encoded == 0
    return columns


def _to_byte_planes(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the low byte planes of all values, then a bitmap and high planes for any wide ones."""
    for position in range(width):
        if position == _NARROW_BYTES:
            is_wide = values >= 256**_NARROW_BYTES
            values = values[is_wide]
            yield np.packbits(is_wide)
        yield values.view(np.uint8)[position::8].copy()


def _from_byte_planes(stream: BytesIO, n_rows: int, width: int) -> np.ndarray:
    def read_planes(count: int, positions: range) -> np.ndarray:
        decoded = np.zeros(count, _VALUE_DTYPE)
        for position in positions:
            decoded.view(np.uint8)[position::8] = np.frombuffer(
                stream.read(count), np.uint8
            )
        return decoded

    values = read_planes(n_rows, range(min(width, _NARROW_BYTES)))
    if width > _NARROW_BYTES:
        is_wide = np.unpackbits(
            np.frombuffer(stream.read((n_rows + 7) // 8), np.uint8)
        ).view(bool)
        wide_indices = np.flatnonzero(is_wide)
        values[wide_indices] |= read_planes(
            len(wide_indices), range(_NARROW_BYTES, width)
        )
    return values


def _to_record_batch(
    addresses: Sequence[int],
    kind: int,
    sender: int,
    row_counts: Sequence[int],
    payloads: Sequence[bytes],
    is_plain: bool = False,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "address": np.asarray(addresses, np.int64),
            "kind": np.full(len(row_counts), kind),
            "sender": np.full(len(row_counts), sender),
            "rows": np.asarray(row_counts, np.int64),
            "is_plain": np.full(len(row_counts), is_plain),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
