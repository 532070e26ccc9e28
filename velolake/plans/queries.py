"""Entry points that run the lake's batch jobs on a data directory.

Each query writes to a new lake in the shared directory and returns the data it reads back. A fixed
clock makes the results reproducible; call the jobs directly to maintain a persistent lake.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from velolake.functions.times import timestamp_literal
from velolake.plans import (
    gate,
    gold,
    hourly,
    landing,
    loads,
    maintenance,
    refresh,
    silver,
)
from velolake.plans.trial import (
    RUN_CLOCK,
    create_scratch_lake,
    create_scratch_warehouse,
)
from velolake.session import new_scratch_path
from velolake.sources import files
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER, Feed
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT

INITIAL_LOAD_CUTOFF = datetime(2024, 11, 4)


def land_bike_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched station lists and report the outcome of every attempt."""
    return _land(Extract(spark, data_dir), BIKE)


def land_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched weather documents and report the outcome of every attempt."""
    return _land(Extract(spark, data_dir), WEATHER)


def ingest_bronze_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds and list the runs, flagging those in which both feeds landed."""
    data = Extract(spark, data_dir)
    return landing.ingest(
        data.polls(BIKE), data.polls(WEATHER), create_scratch_lake(spark)
    )


def rebuild_silver_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver station table from newly landed JSON files."""
    return _land_and_flatten(Extract(spark, data_dir), BIKE)


def rebuild_silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver weather table from newly landed JSON files."""
    return _land_and_flatten(Extract(spark, data_dir), WEATHER)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the parsed bronze tables and report its output by date."""
    parsed_paths = Extract(spark, data_dir).bronze_paths()
    return silver.rebuild_silver(
        spark, create_scratch_lake(spark), RUN_CLOCK, parsed_paths
    )


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's current name, position and capacity."""
    return _publish(DIM_STATION, Extract(spark, data_dir).silver(BIKE))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest weather reading for each hour."""
    return _publish(DIM_WEATHER, Extract(spark, data_dir).silver(WEATHER))


def fact_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stock, utilization and the empty and full flags per station and hour."""
    return _publish(FACT, Extract(spark, data_dir).silver(BIKE))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job and return control totals for the three published tables."""
    target = create_scratch_warehouse(spark)
    silver_paths = Extract(spark, data_dir).silver_paths()
    warehouse = gold.rebuild_gold(
        spark, target.lake_root, target.namespace, RUN_CLOCK, silver_paths
    )
    return gold.compute_control_totals(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw responses through every layer and return the denormalized star schema."""
    data = Extract(spark, data_dir)
    target = create_scratch_warehouse(spark)
    warehouse = refresh.refresh_lake(
        data.polls(BIKE),
        data.polls(WEATHER),
        target.lake_root,
        target.namespace,
        RUN_CLOCK,
    )
    return gold.read_star(warehouse)


def gated_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated hourly refresh and report when each payload was released downstream."""
    data = Extract(spark, data_dir)
    target = create_scratch_warehouse(spark)
    polls = data.polls(BIKE), data.polls(WEATHER)
    return gate.run_gated_refresh(*polls, target.lake_root, target.namespace, RUN_CLOCK)


def staged_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an older star schema with a full load and report the changes by table and date."""
    data = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    is_before_cutoff = col("processed_at") < timestamp_literal(INITIAL_LOAD_CUTOFF)
    stations, weather = (
        data.silver(feed).filter(is_before_cutoff) for feed in (BIKE, WEATHER)
    )
    warehouse.publish(gold.build_star_tables(stations, weather, RUN_CLOCK))
    return loads.load_with_report(warehouse, RUN_CLOCK, data.silver_paths())


def merge_backlog_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table, flatten and upsert the bronze backlog, and label each row's action."""
    data = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.publish(
        {FACT: gold.build_table_for_write(FACT, data.silver(BIKE), RUN_CLOCK)}
    )
    backlog = silver.flatten_stations(data.bronze(BIKE), RUN_CLOCK)
    return maintenance.merge_backlog(warehouse, backlog, RUN_CLOCK).drop(
        "gold_loaded_at"
    )


def dim_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each station's attributes with its validity period (SCD Type 2)."""
    versions = maintenance.build_station_history(Extract(spark, data_dir).silver(BIKE))
    return files.replace_parquet(
        versions, new_scratch_path(spark, "dim_station_history")
    )


def compact_silver_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned copy of the station readings with repeated polls deduplicated."""
    readings = Extract(spark, data_dir).silver(BIKE)
    return maintenance.compact_readings(readings, new_scratch_path(spark, "compacted"))


def late_load_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many station-hours each load added or restated, and how many days late."""
    return maintenance.summarize_load_restatements(
        Extract(spark, data_dir).silver(BIKE)
    )


def join_fact_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly fact table to each station's current attributes."""
    readings = Extract(spark, data_dir).silver(BIKE)
    fact = gold.build_station_fact(readings).drop("gold_loaded_at")
    return gold.join_stations(fact, gold.station_dimension(readings))


def join_fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly fact table to the weather for the same hour."""
    data = Extract(spark, data_dir)
    fact = gold.build_station_fact(data.silver(BIKE)).drop("gold_loaded_at")
    return gold.join_weather(fact, gold.weather_dimension(data.silver(WEATHER)))


def join_fact_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact with the name, position and capacity that each station had at the time."""
    readings = Extract(spark, data_dir).silver(BIKE)
    fact = gold.build_station_fact(readings).drop("gold_loaded_at")
    return maintenance.join_versions(fact, maintenance.build_station_history(readings))


def publish_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station-hours bucketed by station so that reports can avoid a shuffle."""
    return hourly.publish_hours(
        Extract(spark, data_dir).silver(BIKE), create_scratch_warehouse(spark)
    )


def _land(data: Extract, feed: Feed) -> DataFrame:
    lake_root = create_scratch_lake(data.spark)
    return landing.build_landing_report(
        landing.land_feed(data.polls(feed), lake_root, feed), lake_root, feed
    )


def _land_and_flatten(data: Extract, feed: Feed) -> DataFrame:
    lake_root = create_scratch_lake(data.spark)
    landing.land_feed(data.polls(feed), lake_root, feed)
    return silver.rebuild_feed(data.spark, lake_root, feed, RUN_CLOCK)


def _publish(name: str, readings: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(readings.sparkSession)
    warehouse.publish({name: gold.build_table_for_write(name, readings, RUN_CLOCK)})
    return warehouse.read(name)
