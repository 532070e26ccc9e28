"""Sort-based exact deduplication that compares full texts rather than their hashes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lit,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from velolake.llm.columns import ascii_lower, document_key, text_or_empty
from velolake.llm.corpus import keep_documents
from velolake.llm.ranges import HOT_KEY_ROWS, KeepPolicy, range_partition, keep_priority
from velolake.session import materialize

Normaliser = Callable[[Column], Column]

# Splitters (range boundaries) hold a text's leading bytes and a hash of the full text. This keeps
# the sample small for any text length and avoids skew from texts with the same boilerplate prefix.
_SPLITTER_BYTES = 16
_SPLITTER_COLUMNS = ("opening", "spread")

_RESULT_COLUMNS = (
    "document",
    "document.doc_id",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
)


def mark_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser = ascii_lower,
    crowd_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Group rows with identical normalised text and mark one row per group to keep.

    The normalised bytes are range-partitioned on sampled splitters and externally sorted, then
    each text is compared in full with the previous one. A hot key (more than ``crowd_rows``
    duplicates) is sorted in shards, whose first rows are then compared in the same way.

    Returns one row per input row: ``document``, ``doc_id``, ``keep_id`` (the id that ``keep``
    selects in its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null text is treated as empty. A null id is kept only if its group has no other id. Repeated
    rows are all counted, and exactly one row per group is ``kept``. Other columns are ignored,
    texts may have any length, and empty input gives an empty result.
    """
    keyed = docs.select(
        document_key().alias("document"),
        normalise(text_or_empty()).cast("binary").alias("content"),
    ).withColumns(
        {
            "opening": substring("content", 1, _SPLITTER_BYTES),
            "spread": xxhash64("content"),
        }
    )
    partitioned = range_partition(keyed, _SPLITTER_COLUMNS, crowd_rows).withColumn(
        "group_size", lit(1)
    )
    runs = materialize(
        _annotate_duplicate_runs(partitioned, [*_SPLITTER_COLUMNS, "shard"], keep)
    )

    sharded = runs.filter("shard IS NOT NULL")
    merged = _annotate_duplicate_runs(
        sharded.filter("kept"), _SPLITTER_COLUMNS, keep
    ).select(
        col("document").alias("leader"),
        "keep_id",
        "group_size",
        col("kept").alias("leads"),
    )
    rejoined = (
        sharded.select("document", "leader", "kept", "text_sha256")
        .join(merged, "leader")
        .withColumn("kept", col("kept") & col("leads"))
    )
    return (
        runs.filter("shard IS NULL")
        .select(*_RESULT_COLUMNS)
        .union(rejoined.select(*_RESULT_COLUMNS))
    )


def drop_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", normalise: Normaliser = ascii_lower
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_duplicates`` keeps, unchanged."""
    return keep_documents(docs, mark_duplicates(docs, keep, normalise).filter("kept"))


def _annotate_duplicate_runs(
    df: DataFrame, partition_cols: Sequence[str], keep: KeepPolicy
) -> DataFrame:
    """Sort by ``content`` and annotate each row with the details of its run of duplicates.

    Only the first row of a sharded run retains ``content``, which is needed to merge the shards.
    """
    sorted_window = Window.partitionBy(*partition_cols).orderBy("content", "precedence")
    running_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_kept = col("kept")
    run_info = struct(
        col("document").alias("leader"), sha2("content", 256).alias("text_sha256")
    )
    return (
        df.withColumn("precedence", keep_priority(keep))
        .withColumn(
            "kept", ~lag("content").over(sorted_window).eqNullSafe(col("content"))
        )
        .withColumn(
            "first",
            last(when(is_kept, run_info), ignorenulls=True).over(running_window),
        )
        .withColumn("content", when(is_kept & col("shard").isNotNull(), col("content")))
        .select(
            "document",
            *_SPLITTER_COLUMNS,
            "shard",
            "content",
            "group_size",
            "kept",
            "first.*"
        )
        .withColumn(
            "group_size",
            F.sum("group_size").over(Window.partitionBy(*partition_cols, "leader")),
        )
        .withColumn("keep_id", col("leader.doc_id"))
    )
