"""Queries that run a streaming job over all available data in a directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from velolake.operators.joins import broadcast_if_small
from velolake.plans import gold, silver
from velolake.plans.trial import (
    RUN_CLOCK,
    create_scratch_lake,
    create_scratch_warehouse,
)
from velolake.sources import files
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed
from velolake.sources.silver_tables import SilverTable
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT
from velolake.streaming import layers, live, timelines
from velolake.streaming.runner import await_streams


def incremental_silver_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze records into the silver station table and return it."""
    return _stream_to_silver(Extract(spark, data_dir), BIKE)[0]


def incremental_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze records into the silver weather table and return it."""
    return _stream_to_silver(Extract(spark, data_dir), WEATHER)[0]


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into silver and return the same report as the batch silver job."""
    return silver.build_silver_report(
        *_stream_to_silver(Extract(spark, data_dir), *FEEDS)
    )


def incremental_gold_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the silver station stream into gold and return facts with station name and capacity."""
    warehouse = create_scratch_warehouse(spark)
    readings = Extract(spark, data_dir).silver_stream(BIKE)
    await_streams(*layers.upsert_stations(readings, warehouse, RUN_CLOCK))
    stations = broadcast_if_small(
        warehouse.read(DIM_STATION).drop("latitude", "longitude")
    )
    return gold.join_stations(warehouse.read(FACT).drop("gold_loaded_at"), stations)


def incremental_gold_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a silver stream into the weather dimension and return it."""
    warehouse = create_scratch_warehouse(spark)
    await_streams(
        layers.upsert_weather(
            Extract(spark, data_dir).silver_stream(WEATHER), warehouse
        )
    )
    return warehouse.read(DIM_WEATHER)


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the star schema and return the same control totals as the batch gold job."""
    data = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    await_streams(
        *layers.upsert_stations(data.silver_stream(BIKE), warehouse, RUN_CLOCK),
        layers.upsert_weather(data.silver_stream(WEATHER), warehouse),
    )
    return gold.compute_control_totals(warehouse)


def stream_station_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live board with each station's latest valid counts and state."""
    readings = Extract(spark, data_dir).silver_stream(BIKE)
    root = create_scratch_lake(spark)
    await_streams(
        live.write_station_board(readings, f"{root}/board", f"{root}/checkpoint")
    )
    return files.read_parquet(spark, f"{root}/board", live.BOARD_SCHEMA)


def stream_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join empty and full observations from the station stream to the weather stream by hour."""
    data = Extract(spark, data_dir)
    root = create_scratch_lake(spark)
    table = live.stress_weather_table(spark, f"{root}/stress_weather")
    stations = data.silver_stream(BIKE)
    weather = data.silver_stream(WEATHER)
    await_streams(
        live.keep_stress_weather(stations, weather, table, f"{root}/checkpoint")
    )
    return table.read()


def stream_cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live heatmap of occupancy per map cell in sliding three-hour windows."""
    readings = Extract(spark, data_dir).silver_stream(BIKE)
    root = create_scratch_lake(spark)
    table = live.occupancy_table(spark, f"{root}/cell_occupancy")
    await_streams(live.keep_cell_occupancy(readings, table, f"{root}/checkpoint"))
    return table.read()


def stream_stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each state transition between normal, empty and full."""
    readings = Extract(spark, data_dir).silver_stream(BIKE)
    root = create_scratch_lake(spark)
    table = timelines.alert_table(spark, f"{root}/alerts")
    await_streams(timelines.keep_alerts(readings, table, f"{root}/checkpoint"))
    return table.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting sessions, with the start time of the following session."""
    readings = Extract(spark, data_dir).silver_stream(BIKE)
    root = create_scratch_lake(spark)
    table = timelines.session_table(spark, f"{root}/sessions")
    await_streams(timelines.keep_sessions(readings, table, f"{root}/checkpoint"))
    return table.read()


def _stream_to_silver(data: Extract, *feeds: Feed) -> list[DataFrame]:
    root = create_scratch_lake(data.spark)
    tables = [SilverTable(data.spark, root, feed) for feed in feeds]
    streams = []
    for table in tables:
        feed, path = table.feed, table.stream_path()
        records = data.bronze_stream(feed)
        checkpoint = f"{root}/checkpoints/{feed.name}"
        streams.append(layers.append_silver(records, feed, path, checkpoint, RUN_CLOCK))
    await_streams(*streams)
    for table in tables:
        table.adopt_stream()
    return [table.read() for table in tables]
