"""Deterministic top-N selection and deduplication by key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from velolake.functions.times import HOURS_OF_DAY, MICROS_PER_HOUR
from velolake.operators.locality import (
    TIME_BUCKET,
    TASK_ID,
    repartition_by_keys,
    map_blocks,
    pack_runs,
    run_schema,
    unpack_runs,
)

_RUNS_PER_BATCH = 1_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies a rank limit on the map side (``WindowGroupLimit``), so each task shuffles at
    most ``limit`` rows per key, regardless of skew.
    """
    # Spark sorts on an eight-byte prefix where it can, and IDs often share a prefix. Sort on a
    # hash first, and compare the first key itself last.
    window = Window.partitionBy(xxhash64(keys[0]), *reversed(keys)).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, comparing ``recency`` columns left to right, nulls lowest.

    Null keys are grouped like any other value. Streaming input keeps only the ``keys`` and
    ``recency`` columns, with one state row per key.
    """
    if rows.isStreaming:
        latest = rows.groupBy(*keys).agg(F.max(struct(*recency)).alias("_latest"))
        return latest.select(*keys, "_latest.*")
    newest_first = [desc_nulls_last(name) for name in recency]
    return top_per_key(rows, keys, newest_first, 1, "_place").drop("_place")


def deduplicate_within_blocks(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate each block of ``rows`` using the same ordering as ``latest_per_key``.

    Needs no shuffle and little memory. Within a block, output rows are grouped by the first key.
    """
    if rows.isStreaming:
        return rows
    return map_blocks(rows, _latest_of_block, keys, recency)


def latest_per_hour(
    rows: DataFrame,
    key: str,
    recency: Sequence[str],
    stable_cols: Sequence[str],
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a batch's latest row per ``key`` and UTC hour of the first ``recency`` column.

    Uses the same ordering as ``latest_per_key``. Rows for each key and day are packed into one
    run for the shuffle and sort, storing ``stable_cols`` once; a change in those columns starts a
    new run. Each input block emits at most 24 hours per key and day, so no day is too large for a
    task. Each day's output is contiguous and in time order. ``drop_cols`` still break ties but are
    excluded from the result. Rows with a ``TASK_ID`` are routed to that task.
    """
    shared = [key, TIME_BUCKET, *stable_cols]
    output_schema = rows.drop(*drop_cols).schema
    if TASK_ID in rows.columns:
        shared.append(TASK_ID)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hours in _merge_sorted_runs(batches, key, recency, shared):
            yield from hours.select(output_schema.names).to_batches()

    packed_schema = run_schema(
        StructType(list(rows.schema)).add(TIME_BUCKET, "long"), shared
    )
    runs = map_blocks(
        rows, _latest_of_block_as_runs, key, recency, shared, schema=packed_schema
    )
    return (
        repartition_by_keys(runs, key, TIME_BUCKET)
        .sortWithinPartitions(xxhash64(key), TIME_BUCKET, key)
        .mapInArrow(merge_runs, output_schema)
    )


def _latest_of_block(
    block: pa.Table, keys: Sequence[str], recency: Sequence[str]
) -> pa.Table:
    return _latest_per_group(block, _group_ids(block, keys), recency)


def _latest_of_block_as_runs(
    block: pa.Table, key: str, recency: Sequence[str], shared: Sequence[str]
) -> pa.Table:
    timestamps = block[recency[0]]
    days = pa.array(
        _epoch_hours(timestamps) // HOURS_OF_DAY, mask=timestamps.is_null().to_numpy()
    )
    return pack_runs(
        _deduplicate_block_by_hour(
            block.append_column(TIME_BUCKET, days), key, recency
        ),
        shared,
    )


def _merge_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    key: str,
    recency: Sequence[str],
    shared: Sequence[str],
) -> Iterator[pa.Table]:
    """Merge runs sorted by key and day, buffering the last group as it may span batches."""
    pending = []
    for batch in batches:
        for offset in range(0, batch.num_rows, _RUNS_PER_BATCH):
            rows = unpack_runs(batch.slice(offset, _RUNS_PER_BATCH), shared)
            hours = _deduplicate_block_by_hour(
                pa.concat_tables([*pending, rows]), key, recency
            )
            is_pending = _null_safe_equals(hours[key], rows[key][-1])
            is_pending = pc.and_(
                is_pending, _null_safe_equals(hours[TIME_BUCKET], rows[TIME_BUCKET][-1])
            )
            pending = [hours.filter(is_pending)]
            yield hours.filter(pc.invert(is_pending))
    yield from pending


def _deduplicate_block_by_hour(
    block: pa.Table, key: str, recency: Sequence[str]
) -> pa.Table:
    hour_of_day = _epoch_hours(block[recency[0]]) % HOURS_OF_DAY
    group_ids = _group_ids(block, [key, TIME_BUCKET]) * HOURS_OF_DAY + hour_of_day
    return _latest_per_group(block.combine_chunks(), group_ids, recency)


def _epoch_hours(timestamps: pa.ChunkedArray) -> np.ndarray:
    return timestamps.cast(pa.int64()).fill_null(0).to_numpy() // MICROS_PER_HOUR


def _null_safe_equals(values: pa.ChunkedArray, value: pa.Scalar) -> pa.ChunkedArray:
    return (
        pc.equal(values, value).fill_null(False) if value.is_valid else values.is_null()
    )


def _group_ids(block: pa.Table, keys: Sequence[str]) -> np.ndarray:
    encoded_keys = [
        block[key].combine_chunks().dictionary_encode("encode") for key in keys
    ]
    return np.ravel_multi_index(
        [key.indices.to_numpy() for key in encoded_keys],
        [len(key.dictionary) for key in encoded_keys],
    )


def _latest_per_group(
    block: pa.Table, group_ids: np.ndarray, recency: Sequence[str]
) -> pa.Table:
    sort_cols = {}
    for name in recency:
        if pa.types.is_floating(block[name].type):
            # Spark sorts NaN above every number, whereas Arrow sorts it alongside nulls.
            sort_cols[f"_{name}_is_nan"] = pc.is_nan(block[name])
        sort_cols[name] = block[name]
    sort_keys = [("_group", "ascending"), *((name, "descending") for name in sort_cols)]
    order = pc.sort_indices(
        pa.table({"_group": group_ids, **sort_cols}), sort_keys
    ).to_numpy()
    return block.take(order[np.diff(group_ids[order], prepend=-1) != 0])
