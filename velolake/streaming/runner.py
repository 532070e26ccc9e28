"""Helpers for starting streams and merging their micro-batches into tables.

A watermark would drop late rows and rows without an event time, and a state store without one would
grow unbounded. Jobs that update past results therefore keep their history in a date-partitioned
table and merge each batch into the affected dates. The merge is idempotent, so replays are safe.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from velolake.session import validate_required_args
from velolake.sources import files
from velolake.sources.dated import DatedTable

Transform = Callable[[DataFrame], DataFrame]


def build_stream_writer(
    df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with the trigger interval ``every``, or an ``availableNow`` trigger if unset."""
    validate_required_args(checkpoint=checkpoint)
    writer = df.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class StagingArea:
    """A directory that stages a batch's merged rows before they are written to ``target``.

    An interrupted overwrite can lose existing rows. When that batch is replayed, it reads the
    complete staged result instead of merging again. The next batch reuses the directory.
    """

    spark: SparkSession
    checkpoint: str
    target: str

    def is_needed(self) -> bool:
        """Return whether target or staged data exists. A first write has nothing to merge or lose."""
        return files.exists(self.spark, self.target) or files.exists(
            self.spark, self._folder
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch has been fully staged."""
        return files.is_flag_on(self.spark, f"{self._folder}/_batch_{batch_id}")

    def hold(self, merged: DataFrame, batch_id: int) -> DataFrame:
        """Stage ``merged`` unless this batch is already staged, then return the staged rows."""
        if not self.holds(batch_id):
            merged.write.parquet(self._folder, mode="overwrite")
            files.set_flag(self.spark, f"{self._folder}/_batch_{batch_id}")
        return self.read(merged.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read the staged rows."""
        return files.read_parquet(self.spark, self._folder, schema)

    @property
    def _folder(self) -> str:
        return f"{self.checkpoint}/staged"


def recompute_affected_dates(
    df: DataFrame,
    deduplicate: Transform,
    update_table: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    time_column: str = "observation_time",
) -> StreamingQuery:
    """For each batch, call ``update_table`` with the history of the affected dates and the batch ID.

    The history contains all rows ever received for those dates, after applying ``deduplicate``.
    """
    history = DatedTable(
        df.sparkSession, f"{checkpoint}/history", df.schema, time_column
    )
    staging = StagingArea(history.spark, checkpoint, history.path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if staging.is_needed():
            merged = deduplicate(history.read_dates_of(batch).unionByName(batch))
            affected_history = staging.hold(merged, batch_id)
            history.replace_dates(affected_history)
        else:
            history.replace(deduplicate(batch))
            affected_history = history.read()
        update_table(affected_history, batch_id)

    return (
        build_stream_writer(df, checkpoint, every).foreachBatch(process_batch).start()
    )


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for ``availableNow`` streams to finish. If one fails, stop the others and raise its error."""
    try:
        for stream in streams:
            stream.awaitTermination()
    finally:
        for stream in streams:
            stream.stop()
