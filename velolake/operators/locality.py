"""Keeping the rows of a time series side by side, so that shuffles and files compress well.

A station's rows repeat its id, name and position. Dealt out by hour or by stamp, every row carries
these in full; dealt out a day at a time, they cost next to nothing.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    hour,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from velolake.functions.times import date_of
from velolake.session import get_shuffle_partitions
from velolake.sources.files import get_scan_size_bytes, create_literal_df

TIME_BUCKET = "_stretch"
TASK_ID = "_task"
BLOCK_BYTES = 32 * 2**20
SKEWED_DAY_ROWS = 20_000
ROWS_PER_TASK = 2_000_000
TASK_FILE_BYTES = 16 * 2**20

_MINUTES_PER_DAY = 1_440
_ROWS_PER_BATCH = 10_000


def map_blocks(
    rows: DataFrame,
    shrink: Callable[..., pa.Table],
    *args: object,
    block_bytes: int = BLOCK_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Replace each ``block_bytes`` of a task's rows by ``shrink(block, *args)``.

    A sort or an aggregation before a shuffle holds all that its task reads, which unpacked is many
    times the size of the files. This holds one block. ``schema`` defaults to that of ``rows``.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes):
            yield from shrink(block, *args).to_batches(_ROWS_PER_BATCH)

    apply.__name__ = shrink.__name__
    return rows.mapInArrow(apply, schema or rows.schema)


def run_schema(schema: StructType, shared: Sequence[str]) -> StructType:
    """The schema that ``pack_runs`` gives to rows of ``schema``."""
    runs = StructType()
    for field in schema:
        kind = field.dataType if field.name in shared else ArrayType(field.dataType)
        runs.add(field.name, kind, metadata=field.metadata)
    return runs


def pack_runs(block: pa.Table, shared: Sequence[str]) -> pa.Table:
    """One row for each run of rows that agree in the ``shared`` columns; the others become lists.

    Compression hides repeats only on disk. Packed, they are gone from a task's memory as well.
    """
    differs = np.logical_or.reduce(
        [_differs_from_previous(block[name]) for name in shared]
    )
    starts = np.flatnonzero(np.append(True, differs))
    offsets = pa.array(np.append(starts, block.num_rows), pa.int32())

    def packed(name: str) -> pa.Array:
        values = block[name].combine_chunks()
        return (
            values.take(starts)
            if name in shared
            else pa.ListArray.from_arrays(offsets, values)
        )

    return pa.table({name: packed(name) for name in block.column_names})


def unpack_runs(runs: pa.RecordBatch, shared: Sequence[str]) -> pa.Table:
    """The rows from which ``pack_runs`` made ``runs``."""
    names = runs.schema.names
    lengths = pc.list_value_length(
        next(runs[name] for name in names if name not in shared)
    )
    run = np.repeat(np.arange(runs.num_rows), lengths.to_numpy())
    return pa.table(
        {
            name: runs[name].take(run) if name in shared else runs[name].flatten()
            for name in names
        }
    )


def with_time_bucket(
    rows: DataFrame, key: str, time: str, crowded_rows: int = SKEWED_DAY_ROWS
) -> DataFrame:
    """Add ``STRETCH``, which numbers unbroken periods of a key that are small enough for one task.

    A stretch is a day, or a minute of a day on which the key has more than ``crowded_rows``.
    ``rows`` is read twice, and one number is broadcast for each such day.
    """
    day = date_of(col(time))
    keyed = rows.withColumn("_key_day", xxhash64(key, day))
    crowded = (
        keyed.groupBy("_key_day")
        .agg((F.count("*") > crowded_rows).alias("_is_crowded"))
        .filter("_is_crowded")
    )
    minute = when(col("_is_crowded"), hour(time) * 60 + F.minute(time)).otherwise(0)
    stretch = unix_date(day).cast("bigint") * _MINUTES_PER_DAY + minute
    marked = keyed.join(broadcast(crowded), "_key_day", "left")
    return marked.select(*rows.columns, stretch.alias(TIME_BUCKET))


def with_date_task(
    rows: DataFrame, key: str, time: str, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Add ``TASK``, the partition in which a key's day can be both reduced and written by date.

    Small dates share a task, and one of more than ``task_rows`` is cut by ``key``. The dates are
    counted at once: a list bounded by the calendar, not by the data.
    """
    # A hash, unlike the date itself, also matches for the rows without a time.
    dated = rows.withColumn("_date", xxhash64(date_of(col(time))))
    counts = sorted(dated.groupBy("_date").count().collect())
    cores = rows.sparkSession.sparkContext.defaultParallelism
    room = min(task_rows, sum(count for _, count in counts) / cores)
    spans, tasks, filled = [], 1, 0
    for date, count in counts:
        if filled and filled + count > room:
            tasks, filled = tasks + 1, 0
        pieces = ceil(count / task_rows)
        spans.append((date, tasks - 1, pieces))
        tasks, filled = tasks + pieces - 1, filled + count
    of_date = create_literal_df(
        rows.sparkSession, spans, "_date long, _first int, _pieces int"
    )
    task = coalesce(col("_first") + pmod(F.hash(key), "_pieces"), lit(0))
    marked = dated.join(broadcast(of_date), "_date", "left")
    return marked.select(*rows.columns, task.alias(TASK_ID, metadata={"tasks": tasks}))


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Enough tasks for none to sort more than ``TASK_FILE_BYTES`` of the files behind ``rows``.

    Adaptive execution merges partitions but never splits one that is to be sorted, so with a fixed
    number a task grows with the input. None while the session's own partitions are small enough.
    """
    spark = rows.sparkSession
    needed = ceil(get_scan_size_bytes(rows) / TASK_FILE_BYTES)
    partitions = get_shuffle_partitions(spark)
    fits = needed <= min(partitions, spark.sparkContext.defaultParallelism)
    return None if fits else max(needed, partitions)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows that agree in ``keys`` together: in their ``TASK``, if they name one."""
    if TASK_ID in rows.columns:
        return rows.repartitionById(rows.schema[TASK_ID].metadata["tasks"], TASK_ID)
    tasks = estimate_sort_partitions(rows)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _differs_from_previous(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    if pa.types.is_floating(values.type):
        # By their bits, NaNs are alike and the two zeros are not.
        values = values.view(f"int{values.type.bit_width}")
    later, earlier = values[1:], values[:-1]
    one_is_null = pc.xor(later.is_null(), earlier.is_null())
    return pc.coalesce(pc.not_equal(later, earlier), one_is_null).to_numpy(
        zero_copy_only=False
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            block = pa.Table.from_batches(held).combine_chunks()
            held = []
            size = 0
            yield block
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
