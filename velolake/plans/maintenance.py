"""Maintenance between rebuilds: backlog upserts, silver compaction and station history."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from velolake.functions.parsing import all_not_null
from velolake.functions.times import date_of, hour_bucket
from velolake.operators.joins import broadcast_if_small
from velolake.operators.latest import latest_per_key
from velolake.operators.locality import TIME_BUCKET, map_blocks, with_time_bucket
from velolake.operators.sequences import find_change_points
from velolake.plans.gold import (
    STATION_HOUR,
    TIE_BREAKERS,
    last_per_stamp,
    build_stored_table,
    with_join_hour,
)
from velolake.session import materialize
from velolake.sources import files
from velolake.sources.dated import DATE_COLUMN, DatedTable, collect_distinct_dates
from velolake.sources.warehouse import FACT, Warehouse

VERSIONED_COLUMNS = ("station_name", "latitude", "longitude", "nb_docks")

# Poll statistics on each compacted row, mapped to the aggregate function that merges them.
_COMPACTION_AGGREGATES = {
    "copies": "sum",
    "first_processed_at": "min",
    "last_processed_at": "max",
}


def merge_backlog(
    warehouse: Warehouse, backlog: DataFrame, clock: datetime
) -> DataFrame:
    """Upsert silver rows into the published fact table and return it with each row's ``action``.

    A row is ``inserted`` if its key is new and ``updated`` only if the backlog observation is
    strictly later. All other rows are ``kept``, so the merge is idempotent. Only date partitions
    with an insert or update are rewritten. They are staged first, so if the application crashes
    during the swap, the next call completes it.
    """
    spark = warehouse.spark
    staging_path = f"{warehouse.path(FACT)}.staged"
    incoming = materialize(build_stored_table(FACT, backlog, clock))

    def commit_staged() -> None:
        warehouse.update(FACT, files.read_parquet(spark, staging_path, incoming.schema))
        files.set_flag(spark, f"{staging_path}/_pending", is_on=False)

    if files.is_flag_on(spark, f"{staging_path}/_pending"):
        commit_staged()

    fact = warehouse.hourly_table(FACT, incoming.schema)
    affected_dates = collect_distinct_dates(incoming, "join_hour")
    existing = fact.read(affected_dates)

    # Each key has at most two rows: one existing and one incoming.
    recency_window = Window.partitionBy(*STATION_HOUR, DATE_COLUMN).orderBy(
        desc("exact_observation_time"), desc("is_stored")
    )
    action = (
        when(col("is_stored"), "kept")
        .when(lead("is_stored").over(recency_window), "updated")
        .otherwise("inserted")
    )
    merged = materialize(
        existing.withColumn("is_stored", lit(True))
        .unionByName(incoming.withColumn("is_stored", lit(False)))
        .withColumn(DATE_COLUMN, date_of(col("join_hour")))
        .repartition("station_id", DATE_COLUMN)
        .withColumns({"action": action, "place": row_number().over(recency_window)})
        .filter("place = 1")
        .drop("is_stored", "place", DATE_COLUMN)
    )

    changes = merged.filter(col("action") != "kept")
    if changed_dates := collect_distinct_dates(changes, "join_hour"):
        files.replace_parquet(
            fact.on_dates(merged, changed_dates).drop("action"), staging_path
        )
        files.set_flag(spark, f"{staging_path}/_pending")
        commit_staged()

    unaffected = fact.read_except(affected_dates).withColumn("action", lit("kept"))
    return unaffected.unionByName(merged).drop(*TIE_BREAKERS[FACT])


def compact_readings(readings: DataFrame, path: str) -> DataFrame:
    """Deduplicate repeated polls of each observation and write the result partitioned by date.

    The compacted table produces the same gold tables as ``readings``.
    """
    observation_columns = readings.drop("processed_at").columns
    polls = with_time_bucket(readings, "station_id", "observation_time").select(
        TIME_BUCKET,
        *observation_columns,
        lit(1).cast("bigint").alias("copies"),
        col("processed_at").alias("first_processed_at"),
        col("processed_at").alias("last_processed_at"),
    )
    compacted = (
        map_blocks(polls, _fold_polls)
        .repartition("station_id", TIME_BUCKET)
        .groupBy(TIME_BUCKET, *observation_columns)
        .agg(
            *(
                call_function(func, col(name)).alias(name)
                for name, func in _COMPACTION_AGGREGATES.items()
            )
        )
        .withColumn(DATE_COLUMN, date_of(col("observation_time")))
        .select(*observation_columns, DATE_COLUMN, *_COMPACTION_AGGREGATES)
    )
    table = DatedTable(
        readings.sparkSession, path, compacted.schema, "observation_time"
    )
    table.replace(compacted)
    return table.read()


def _fold_polls(block: pa.Table) -> pa.Table:
    """Aggregate duplicate polls within a block and sort by station and observation time."""
    observation_columns = [
        name for name in block.column_names if name not in _COMPACTION_AGGREGATES
    ]
    aggregated = block.group_by(observation_columns, use_threads=False).aggregate(
        list(_COMPACTION_AGGREGATES.items())
    )
    renamed = aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in _COMPACTION_AGGREGATES.items()}
    )
    sort_keys = [("station_id", "ascending"), ("observation_time", "ascending")]
    return renamed.select(block.column_names).cast(block.schema).sort_by(sort_keys)


def build_station_history(readings: DataFrame) -> DataFrame:
    """Every version of each station's name, position and capacity, with its validity period.

    Rows that lack any of these are skipped, and a return to earlier values is a new version.
    """
    valid_readings = readings.filter(
        all_not_null("station_id", "observation_time", *VERSIONED_COLUMNS)
    )
    candidates = _find_change_candidates(valid_readings).withColumn(
        "attributes", struct(*VERSIONED_COLUMNS)
    )
    return find_change_points(
        candidates, ["station_id"], "observation_time", "attributes"
    ).select(
        "station_id",
        col("ordinal").cast("int").alias("version"),
        "attributes.station_name",
        "attributes.latitude",
        "attributes.longitude",
        col("attributes.nb_docks").alias("total_docks"),
        col("observation_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("next_time").isNull().alias("is_current"),
    )


def join_versions(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each fact row to the ``build_station_history`` version valid at observation time.

    A fact row is the latest in its hour, so it matches the latest version starting in or before
    that hour. Forward filling versions per station avoids joining every hour to every version.
    """
    attributes = ("version", "station_name", "latitude", "longitude", "total_docks")
    version_starts = versions.withColumn("join_hour", hour_bucket(col("valid_from")))
    changes = latest_per_key(version_starts, STATION_HOUR, ["version"]).select(
        *STATION_HOUR, struct(*attributes).alias("change")
    )
    forward_fill_window = (
        Window.partitionBy("station_id")
        .orderBy("join_hour", col("change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        fact.unionByName(changes, allowMissingColumns=True)
        .withColumn("valid", last("change", ignorenulls=True).over(forward_fill_window))
        .filter("change IS NULL")
        .select(*fact.columns, "valid.*")
    )


def _find_change_candidates(readings: DataFrame) -> DataFrame:
    """Return one row per station and timestamp at which a version may start.

    Attributes rarely change. A station-day with a single set of values is reduced to its earliest
    timestamp by map-side aggregation, so only the few remaining days need sorting.
    """
    day_keys = ["station_id", DATE_COLUMN]
    dated_readings = readings.withColumn(DATE_COLUMN, date_of(col("observation_time")))
    first_observations = materialize(
        dated_readings.groupBy(*day_keys, *VERSIONED_COLUMNS).agg(
            F.min("observation_time").alias("observation_time")
        )
    )
    changed_days = broadcast_if_small(
        first_observations.groupBy(day_keys)
        .count()
        .filter("count > 1")
        .select(day_keys)
    )
    unchanged_day_rows = first_observations.join(changed_days, day_keys, "left_anti")
    changed_day_rows = last_per_stamp(
        dated_readings.join(changed_days, day_keys, "left_semi")
    )
    return unchanged_day_rows.unionByName(
        changed_day_rows.select(unchanged_day_rows.columns)
    )


def summarize_load_restatements(readings: DataFrame) -> DataFrame:
    """Count new, restated and unchanged station-hours per silver load and observation date.

    Shows how far back each load's data goes, and so which gold dates a backfill has to cover.
    """
    valid_readings = with_join_hour(
        readings.filter(all_not_null("station_id", "observation_time"))
    )
    latest_time = col("newest")
    previous_latest_time = col("known")
    return (
        _summarize_station_hour_loads(valid_readings)
        .groupBy("processed_at", date_of(col("join_hour")).alias("observation_date"))
        .agg(
            F.sum("rows").alias("rows_loaded"),
            count_if(previous_latest_time.isNull()).alias("new_hours"),
            count_if(latest_time > previous_latest_time).alias("restated_hours"),
            count_if(latest_time <= previous_latest_time).alias("unchanged_hours"),
        )
        .withColumn(
            "days_back", datediff(date_of(col("processed_at")), "observation_date")
        )
    )


def _summarize_station_hour_loads(readings: DataFrame) -> DataFrame:
    """Aggregate readings per station-hour and load.

    ``rows`` is the row count, ``newest`` the latest observation time in the load, and ``known``
    the latest observation time in any earlier load.

    A stuck terminal can repeat the same hour in every load. To limit the resulting skew, loads are
    compared within each load hour, and only a running maximum is carried across hours.
    """
    load_hour_keys = [*STATION_HOUR, "load_hour"]
    loads = (
        readings.groupBy(*STATION_HOUR, "processed_at")
        .agg(count("*").alias("rows"), F.max("observation_time").alias("newest"))
        .withColumn("load_hour", hour_bucket(col("processed_at")))
    )

    def compute_previous_max(partition_keys: list[str], order_column: str) -> Column:
        window = (
            Window.partitionBy(partition_keys)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(window)

    previous_hours_max = (
        loads.groupBy(load_hour_keys)
        .agg(F.max("newest").alias("newest"))
        .select(
            *load_hour_keys,
            compute_previous_max([*STATION_HOUR], "load_hour").alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    previous_latest_time = greatest(
        compute_previous_max(load_hour_keys, "processed_at"), "carried"
    )
    return loads.join(previous_hours_max, load_hour_keys, "left").withColumn(
        "known", previous_latest_time
    )
