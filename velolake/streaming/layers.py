"""Incremental loads of the silver and gold layers. The results match those of a full rebuild."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from velolake.operators.latest import latest_per_key
from velolake.operators.locality import TASK_ID, repartition_by_keys, with_date_task
from velolake.plans import gold, silver
from velolake.session import materialize
from velolake.sources import bronze, files
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed
from velolake.sources.silver_tables import SilverTable
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT, Warehouse
from velolake.streaming.runner import StagingArea, await_streams, build_stream_writer

_FACT_COLUMN_MAPPING = {
    "observation_time": "exact_observation_time",
    "nb_bikes": "total_bikes",
}
_FACT_ORDER_COLUMNS = [
    _FACT_COLUMN_MAPPING.get(name, name) for name in gold.STATION_RECENCY
]


def append_silver(
    records: DataFrame,
    feed: Feed,
    path: str,
    checkpoint: str,
    clock: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Flatten a bronze stream into the Parquet table at ``path``, processing each file exactly once.

    The sink keeps a commit log in the table, so use a directory that no batch rebuild writes to.
    """
    writer = build_stream_writer(
        silver.flatten(records, feed, clock), checkpoint, every
    )
    return writer.start(path, "parquet")


def upsert_stations(
    readings: DataFrame,
    warehouse: Warehouse,
    clock: datetime | None = None,
    every: str | None = None,
    source: str = "",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert a stream of silver station rows into the fact table and the station dimension.

    Only the fact dates affected by a batch are rewritten, and an older row never replaces a newer
    one in either table. Each ``source`` has its own checkpoint.
    """
    start_upsert = partial(_upsert, readings, warehouse, clock, every, source)
    return (
        start_upsert(FACT, gold.STATION_HOUR, _FACT_ORDER_COLUMNS),
        start_upsert(DIM_STATION, ["station_id"], gold.STATION_RECENCY),
    )


def upsert_weather(
    readings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    source: str = "",
) -> StreamingQuery:
    """Upsert readings into the weather dimension, correcting past hours when late data arrives."""
    start_upsert = partial(_upsert, readings, warehouse, None, every, source)
    return start_upsert(DIM_WEATHER, ["join_hour"], gold.WEATHER_RECENCY)


def run_incremental_load(warehouse: Warehouse, clock: datetime | None = None) -> None:
    """Load the data that has landed in the lake since the last call into the star schema.

    Streams do not propagate deletes. When a landed payload is replaced, the files for its timestamp
    are read again and gold deduplicates them; to remove the old payload's rows, rebuild silver and
    gold. The first call after a silver rebuild reprocesses all of bronze.
    """
    spark, root = warehouse.spark, warehouse.lake_root
    tables = {feed: SilverTable(spark, root, feed) for feed in FEEDS}

    def start_silver(feed: Feed) -> StreamingQuery:
        records = bronze.stream_records(spark, root, feed)
        checkpoint = f"{root}/checkpoints/silver/{feed.name}{tables[feed].generation()}"
        return append_silver(
            records, feed, tables[feed].stream_path(), checkpoint, clock
        )

    def read_silver_stream(feed: Feed) -> DataFrame:
        return files.stream_parquet(
            spark, tables[feed].stream_path(), feed.silver_schema
        )

    await_streams(*map(start_silver, FEEDS))
    for table in tables.values():
        table.adopt_stream()
    await_streams(
        *upsert_stations(
            read_silver_stream(BIKE), warehouse, clock, source=tables[BIKE].generation()
        ),
        upsert_weather(
            read_silver_stream(WEATHER), warehouse, source=tables[WEATHER].generation()
        ),
    )
    warehouse.register()


def _upsert(
    readings: DataFrame,
    warehouse: Warehouse,
    clock: datetime | None,
    every: str | None,
    source: str,
    name: str,
    key: Sequence[str],
    recency: Sequence[str],
) -> StreamingQuery:
    """Upsert each micro-batch into the table ``name``, keeping the existing row on a tie."""
    checkpoint = (
        f"{warehouse.lake_root}/checkpoints/gold/{warehouse.namespace}/{name}{source}"
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage per table version so rows merged with one version are not replayed into the next.
        staging_path = f"{checkpoint}/{warehouse.version(name)}"
        staging = StagingArea(warehouse.spark, staging_path, warehouse.path(name))
        if staging.is_needed():
            updates = materialize(
                gold.build_table_for_write(name, batch, clock).drop(TASK_ID)
            )
            existing = warehouse.displaced_by(name, updates).withColumn(
                "is_stored", lit(True)
            )
            combined = existing.unionByName(updates, allowMissingColumns=True)
            deduplicate = _deduplicate_fact_by_date if name == FACT else latest_per_key
            merged = deduplicate(combined, key, [*recency, "is_stored"]).drop(
                "is_stored"
            )
            updates = staging.hold(merged, batch_id)
        else:
            updates = gold.build_table_for_write(name, batch, clock)
        warehouse.update(name, updates)

    return (
        build_stream_writer(readings, checkpoint, every)
        .foreachBatch(upsert_batch)
        .start()
    )


def _deduplicate_fact_by_date(
    fact: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest fact row per key, co-locating each date's rows so names compress well."""
    repartitioned = repartition_by_keys(with_date_task(fact, *gold.STATION_HOUR))
    return latest_per_key(repartitioned, [*key, TASK_ID], recency).drop(TASK_ID)
