"""Cross-document line deduplication using line hashes and per-document keep bitmaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    first,
    flatten,
    lag,
    length,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from velolake.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    let,
    text_or_empty,
)
from velolake.llm.ranges import HOT_KEY_ROWS, KeepPolicy, range_partition, keep_priority
from velolake.session import materialize

# Use 128 bits, since 64-bit line hashes would collide in a large corpus.
_HASH_COLUMNS = ("high", "low")


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: KeepPolicy = "smallest",
    once: bool = False,
    crowd_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute which lines to keep in each document, without shuffling any text.

    A line's dedup key is the line with surrounding whitespace trimmed and A-Z lowercased. A key
    with at least ``min_chars`` characters that occurs in at least ``min_documents`` distinct ids
    is kept only in the document selected by the ``keep`` policy. With ``once``, only its first
    occurrence in that document is kept.

    Key hashes are range-partitioned and sorted by document and position, so each key's first
    occurrence is processed first. Hot keys with more than ``crowd_rows`` lines are sorted in
    shards, and the per-shard first occurrences are then merged.

    Returns ``document`` and ``keep_runs``, the document's bitmap, run-length encoded as the
    zero-based ``start`` and ``length`` of each run of kept lines. Documents with no dropped lines
    are omitted.

    A null or empty text is treated as one empty line. Rows with the same id, including null, count
    as one document, and duplicate rows share a bitmap. Other columns are ignored, there is no
    limit on text length, and empty input returns an empty result.
    """
    occurrences = range_partition(
        materialize(_line_occurrences(docs, min_chars)), _HASH_COLUMNS, crowd_rows
    )
    key_window = Window.partitionBy(*_HASH_COLUMNS, "shard").orderBy("place")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_id = col("document.doc_id")
    is_new_document = (row_number().over(key_window) == 1) | ~lag(doc_id).over(
        key_window
    ).eqNullSafe(doc_id)
    is_common = col("documents") >= min_documents
    candidates = materialize(
        occurrences.withColumn(
            "place", struct(keep_priority(keep).alias("holder"), "position")
        )
        .withColumns(
            {
                "first": first("place").over(key_window),
                "opens_document": is_new_document,
            }
        )
        .withColumn("documents", count_if("opens_document").over(unbounded_window))
        .filter(is_common | col("shard").isNotNull())
    )

    sharded = candidates.filter("shard IS NOT NULL")
    # Safe to broadcast: one row per sharded key, and ``range_partition`` bounds their number.
    hot_key_stats = sharded.groupBy(*_HASH_COLUMNS).agg(
        F.min("first").alias("first"), count_if("opens_document").alias("documents")
    )
    candidates_with_stats = candidates.filter("shard IS NULL").unionByName(
        sharded.drop("first", "documents").join(
            broadcast(hot_key_stats), list(_HASH_COLUMNS)
        )
    )
    in_first_document = doc_id.eqNullSafe(col("first.holder.document.doc_id"))
    should_keep = col("place") == col("first") if once else in_first_document
    return (
        candidates_with_stats.filter(is_common & ~should_keep)
        .groupBy("document", "n_lines")
        .agg(sort_array(collect_set("position")).alias("dropped"))
        .select(
            "document",
            _kept_line_ranges(col("dropped"), col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row."""
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))

    def select_kept_lines(lines: Column) -> Column:
        slices = transform(
            "keep_runs", lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return coalesce(flatten(slices), lines)

    return (
        texts.join(bitmaps.hint("rebalance").hint("shuffle_hash"), "document", "left")
        .withColumn("lines", split("text", "\n"))
        .withColumn("kept", let(col("lines"), select_kept_lines))
        .select(
            "document.doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
            array_join("kept", "\n").alias("text"),
        )
    )


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the location and key hash of every line long enough to be deduplicated."""
    return (
        docs.select(
            document_key().alias("document"),
            split(text_or_empty(), "\n").alias("lines"),
        )
        .withColumn("n_lines", size("lines"))
        .select(
            "document", "n_lines", posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("key", ascii_lower(col("line")))
        .select(
            "document",
            "n_lines",
            "position",
            *(xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _kept_line_ranges(dropped: Column, n_lines: Column) -> Column:
    """Return the line ranges that remain after removing the sorted ``dropped`` positions."""
    runs = zip_with(
        array_prepend(dropped, -1),
        array_append(dropped, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
