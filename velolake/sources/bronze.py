"""The bronze layer: raw response bodies, stored unparsed as one JSON line each.

Data is partitioned as ``ingest_date=<date>/run_id=<timestamp>``. To avoid a small file per district
and hour, all districts share a timestamp's partition, and each line's header identifies its run::

    {"district_id":7,"run_ts":"...","fetched_at":"...","poll_id":42,"body":<the body, verbatim>}

Files of headerless bodies that other pollers write anywhere under the feed's directory are also read.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    exists,
    format_string,
    from_json,
    inline,
    lead,
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from velolake.functions.parsing import STRICT_JSON_OPTIONS
from velolake.functions.times import format_compact_date, format_compact_timestamp
from velolake.session import materialize
from velolake.sources import files
from velolake.sources.feeds import Feed

RUN_KEY = ("district_id", "run_ts")
ATTEMPT_ORDER_COLUMNS = ("fetched_at", "poll_id")

_HEADER_TYPES = {
    "district_id": "bigint",
    "run_ts": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    "poll_id": "bigint",
}
_HEADER_FORMAT = (
    '{"district_id":%s,"run_ts":"%s","fetched_at":"%s","poll_id":%s,"body":'
)
_HEADER_PATTERN = "^" + _HEADER_FORMAT.replace("{", r"\{").replace("%s", '([^",]+)')
_MAX_HEADER_LENGTH = 200
_IN_USE = "_in_use"


def run_partition_columns() -> dict[str, Column]:
    """Return the two partition columns derived from ``run_ts``."""
    return {
        "ingest_date": format_compact_date(col("run_ts")),
        "run_id": format_compact_timestamp(col("run_ts")),
    }


def list_partition_paths(runs: DataFrame, feed_dir: str) -> list[str]:
    """List existing partitions from the first to the last timestamp in ``runs`` on each date."""
    spark = runs.sparkSession
    partition_cols = run_partition_columns()
    if not files.exists(spark, feed_dir):
        return []
    partition_path = format_string("ingest_date=%s/run_id=%s", *partition_cols.values())
    daily_bounds = runs.groupBy(partition_cols["ingest_date"]).agg(
        F.min(partition_path), F.max(partition_path)
    )
    return [
        f"{feed_dir}/{path}"
        for day, first, last in sorted(daily_bounds.collect())
        for path in files.glob_paths(spark, feed_dir, f"ingest_date={day}/run_id=*")
        if first <= path <= last
    ]


def read_runs(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the header fields and ``payload`` of each run stored in ``folders``."""
    lines = (
        spark.read.text(folders)
        if folders
        else files.create_literal_df(spark, [], "value string")
    )
    header_cols = [
        _extract_header_field(col("value"), group).try_cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(_HEADER_TYPES.items(), start=1)
    ]
    return lines.select(*header_cols, _strip_header(col("value")).alias("payload"))


def write_runs(runs: DataFrame, feed_dir: str) -> None:
    """Upsert one valid JSON ``payload`` per run, keeping the most recent fetch.

    New runs are appended and unchanged runs are skipped, so a stream over the directory reads each
    once. A partition is rewritten only when one of its payloads is replaced, and the other
    districts' lines are preserved. Bronze cannot be rebuilt, so those lines are backed up first,
    and the next call completes any interrupted rewrite.
    """
    spark = runs.sparkSession
    backup_dir = f"{feed_dir}.backup"
    runs = runs.select(
        *_HEADER_TYPES, _remove_line_breaks(col("payload")).alias("payload")
    )
    if files.is_flag_on(spark, f"{backup_dir}/{_IN_USE}"):
        _swap_in(
            files.read_parquet(spark, backup_dir, runs.schema), feed_dir, backup_dir
        )

    if existing_paths := list_partition_paths(runs, feed_dir):
        merged = materialize(_merge_runs(read_runs(spark, existing_paths), runs))
        stale_run_ids = merged.filter("replaces").select("run_id").distinct()
        if not stale_run_ids.isEmpty():
            runs_to_rewrite = merged.join(stale_run_ids, "run_id", "left_semi").select(
                runs.columns
            )
            backup_runs = files.replace_parquet(runs_to_rewrite, backup_dir)
            files.set_flag(spark, f"{backup_dir}/{_IN_USE}")
            _swap_in(backup_runs, feed_dir, backup_dir)
        runs = merged.filter("is_first").join(stale_run_ids, "run_id", "left_anti")
    # Use a unique attempt id so that this append does not commit a killed job's pending output.
    attempt_options = {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}
    _build_line_writer(runs).mode("append").options(**attempt_options).text(feed_dir)


def read_records(spark: SparkSession, lake_root: str, feed: Feed) -> DataFrame:
    """Read and parse all bronze records of ``feed``, across all dates."""
    lines = spark.read.text(feed.bronze_path(lake_root), recursiveFileLookup=True)
    return parse_records(_extract_payloads(lines), feed)


def stream_records(spark: SparkSession, lake_root: str, feed: Feed) -> DataFrame:
    """Stream the parsed records of ``feed`` from newly landed files."""
    lines = files.build_stream_reader(spark).text(
        feed.bronze_path(lake_root), recursiveFileLookup=True
    )
    return parse_records(_extract_payloads(lines), feed)


def parse_records(bodies: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each ``payload`` into one record per array element, or one record if not an array.

    A field or list entry of the wrong type becomes null without affecting the others. A non-object
    value yields an all-null record. The ``keep`` columns are copied to each of a body's records.
    """
    list_field = feed.list_member
    entry_schema = StructType.fromDDL(feed.record_schema)[
        list_field
    ].dataType.elementType

    # A single scalar entry nulls the whole list, so fall back to parsing each entry separately.
    def repair_list_field(record: Column, raw_record: Column) -> Column:
        entries = transform(
            raw_record[list_field],
            lambda text: from_json(text, entry_schema, STRICT_JSON_OPTIONS),
        )
        return record.withField(list_field, coalesce(record[list_field], entries))

    has_null_list = exists("elements", lambda record: record[list_field].isNull())
    repaired = zip_with(
        "elements",
        _parse_payload_elements(f"{list_field} array<string>"),
        repair_list_field,
    )
    records = bodies.withColumn(
        "elements", _parse_payload_elements(feed.record_schema)
    ).select(*keep, inline(when(has_null_list, repaired).otherwise(col("elements"))))
    return records.toDF(*(name.lower() for name in records.columns))


def _parse_payload_elements(schema: str) -> Column:
    payload = col("payload")
    parsed_array = from_json(payload, f"array<struct<{schema}>>", STRICT_JSON_OPTIONS)
    # A single scalar element nulls the whole array, so fall back to parsing each one separately.
    parsed_per_element = transform(
        from_json(payload, "array<string>", STRICT_JSON_OPTIONS),
        lambda element: from_json(element, schema, STRICT_JSON_OPTIONS),
    )
    return coalesce(parsed_array, parsed_per_element, array(lit(None)))


def _merge_runs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep each run's latest fetch, flagging inserts (``is_first``) and updates (``replaces``)."""
    newest_first = (desc(name) for name in (*ATTEMPT_ORDER_COLUMNS, "is_new"))
    run_window = Window.partitionBy(*RUN_KEY).orderBy(*newest_first)
    version = struct(*ATTEMPT_ORDER_COLUMNS, "payload")
    previous_version = lead(version).over(run_window)
    return (
        existing.withColumn("is_new", lit(False))
        .unionByName(incoming.withColumn("is_new", lit(True)))
        .withColumns(
            {
                "place": row_number().over(run_window),
                "differs": previous_version != version,
            }
        )
        .filter("place = 1")
        .withColumn("is_first", col("is_new") & col("differs").isNull())
        .withColumn("replaces", col("is_new") & col("differs"))
        .withColumns(run_partition_columns())
    )


def _swap_in(backup_runs: DataFrame, feed_dir: str, backup_dir: str) -> None:
    """Overwrite the partitions in ``backup_runs``, and only then clear the backup's in-use flag."""
    writer = (
        _build_line_writer(backup_runs)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.text(feed_dir)
    files.set_flag(backup_runs.sparkSession, f"{backup_dir}/{_IN_USE}", is_on=False)


def _build_line_writer(runs: DataFrame) -> DataFrameWriter:
    """Build a JSON line writer, rebalancing to avoid small files and split skewed partitions."""
    header = format_string(
        _HEADER_FORMAT, *(col(name).cast("string") for name in _HEADER_TYPES)
    )
    partition_cols = run_partition_columns()
    return (
        runs.withColumns(partition_cols)
        .select(concat(header, "payload", lit("}")).alias("value"), *partition_cols)
        .hint("rebalance", *partition_cols)
        .write.partitionBy(*partition_cols)
    )


def _extract_payloads(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("value") != "").select(
        _strip_header(col("value")).alias("payload")
    )


def _extract_header_field(line: Column, group: int = 0) -> Column:
    return regexp_extract(left(line, lit(_MAX_HEADER_LENGTH)), _HEADER_PATTERN, group)


def _strip_header(line: Column) -> Column:
    """Return the line's payload. Slicing bytes avoids counting the characters of a long body."""
    header_size = octet_length(_extract_header_field(line))
    payload_bytes = line.cast("binary").substr(
        header_size + 1, octet_length(line) - header_size - 1
    )
    return when(header_size > 0, payload_bytes.cast("string")).otherwise(line)


def _remove_line_breaks(payload: Column) -> Column:
    """Remove raw line breaks, which in valid JSON can only be whitespace between tokens."""
    has_line_breaks = payload.contains("\n") | payload.contains("\r")
    return when(has_line_breaks, regexp_replace(payload, "[\r\n]", "")).otherwise(
        payload
    )
