"""Silver to gold: an hourly station fact table with station and weather dimensions.

Every table is deduplicated to the latest observation per key. Ties are broken by the greatest
values of the remaining columns, so the star schema never depends on row order or duplicates.
Null keys are retained as their own groups. Each table builder accepts ``keep``, a list of
additional silver columns to retain from the selected row.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from velolake.functions.aggregates import total
from velolake.functions.stock import is_empty, is_full, utilization_pct
from velolake.functions.times import audit_timestamp, tumbling_hour_window
from velolake.operators.joins import lookup_join
from velolake.operators.latest import (
    deduplicate_within_blocks,
    latest_per_hour,
    latest_per_key,
)
from velolake.operators.locality import (
    TIME_BUCKET,
    TASK_ID,
    with_date_task,
    with_time_bucket,
)
from velolake.plans.silver import COUNTER_PROPERTIES, read_silver
from velolake.session import validate_required_args
from velolake.sources import files
from velolake.sources.feeds import BIKE, WEATHER, Feed
from velolake.sources.warehouse import DIM_STATION, DIM_WEATHER, FACT, Warehouse

STATION_HOUR = ("station_id", "join_hour")
STATION_LOCATION_COLUMNS = ("station_name", "latitude", "longitude")
STATION_RECENCY = (
    "observation_time",
    "station_name",
    "latitude",
    "longitude",
    "nb_bikes",
    "nb_standard_bikes",
    "nb_e_bikes",
    "nb_empty_docks",
    "nb_docks",
)
WEATHER_RECENCY = (
    "observation_time",
    "city",
    "temperature_celsius",
    "humidity_percent",
    "wind_speed_m_s",
    "weather_condition",
)

# Silver columns that order rows during deduplication but are not exposed by the gold table. They
# are stored with it so that a streaming job can compare a later arrival against the full row.
TIE_BREAKERS = {
    FACT: ("station_name", "latitude", "longitude", "nb_docks"),
    DIM_STATION: ("observation_time", *COUNTER_PROPERTIES),
    DIM_WEATHER: ("observation_time", "city", "humidity_percent"),
}


def with_join_hour(readings: DataFrame) -> DataFrame:
    """Add ``join_hour``, the hour in which a silver row was observed."""
    return readings.withColumn(
        "join_hour", tumbling_hour_window(col("observation_time"))["start"]
    )


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Return the latest silver row for each station across all history."""
    candidates = deduplicate_within_blocks(
        readings.drop("processed_at"), ["station_id"], STATION_RECENCY
    )
    return latest_per_key(candidates, ["station_id"], STATION_RECENCY)


def latest_per_station_hour(
    readings: DataFrame, without: Sequence[str] = ()
) -> DataFrame:
    """Return the latest silver row per station and hour, excluding the columns in ``without``.

    Each station-day is shuffled as one packed row, so its output rows stay together. Recomputing
    the hour afterwards is cheaper than shuffling it.
    """
    observations = readings.drop("processed_at")
    if readings.isStreaming:
        return latest_per_key(
            with_join_hour(observations), STATION_HOUR, STATION_RECENCY
        ).drop(*without)
    latest = latest_per_hour(
        observations, "station_id", STATION_RECENCY, STATION_LOCATION_COLUMNS, without
    )
    return with_join_hour(latest)


def last_per_stamp(readings: DataFrame) -> DataFrame:
    """Deduplicate silver rows by station and observation time."""
    keys = ["station_id", "observation_time"]
    tie_breakers = STATION_RECENCY[1:]
    if readings.isStreaming:
        return latest_per_key(readings, keys, tie_breakers)
    candidates = deduplicate_within_blocks(
        with_time_bucket(readings, *keys), keys, tie_breakers
    )
    partitioned = candidates.repartition("station_id", TIME_BUCKET)
    return latest_per_key(partitioned, [*keys, TIME_BUCKET], tie_breakers).drop(
        TIME_BUCKET
    )


def latest_weather_per_hour(readings: DataFrame) -> DataFrame:
    """Return the latest weather row for each hour.

    City is not part of the key: a lake covers one city, even if its spelling varies.
    """
    hourly = with_join_hour(readings.drop("processed_at"))
    candidates = deduplicate_within_blocks(hourly, ["join_hour"], WEATHER_RECENCY)
    return latest_per_key(candidates, ["join_hour"], WEATHER_RECENCY)


def station_dimension(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The current name, position and capacity of each station."""
    return latest_per_station(readings).select(
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        col("nb_docks").alias("total_docks"),
        *keep,
    )


def weather_dimension(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the weather dimension from each observed hour's latest reading, without averaging."""
    return latest_weather_per_hour(readings).select(
        "join_hour", "temperature_celsius", "weather_condition", "wind_speed_m_s", *keep
    )


def build_station_fact(
    readings: DataFrame, clock: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute stock, utilization and empty/full flags per station-hour. Gaps are not filled."""
    bikes = col("nb_bikes")
    docks = col("nb_docks")
    return latest_per_station_hour(readings).select(
        *STATION_HOUR,
        col("observation_time").alias("exact_observation_time"),
        bikes.alias("total_bikes"),
        "nb_standard_bikes",
        "nb_e_bikes",
        "nb_empty_docks",
        utilization_pct(bikes, docks).alias("utilization_pct"),
        is_empty(bikes).alias("is_station_empty"),
        is_full(bikes, docks).alias("is_station_full"),
        audit_timestamp(clock).alias("gold_loaded_at"),
        *keep,
    )


def build_stored_table(
    name: str, readings: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Build the gold table ``name`` in its storage schema, which includes its ``TIE_BREAKERS``."""
    if name == FACT:
        return build_station_fact(readings, clock, TIE_BREAKERS[name])
    build_dimension = {DIM_STATION: station_dimension, DIM_WEATHER: weather_dimension}[
        name
    ]
    return build_dimension(readings, TIE_BREAKERS[name])


def build_table_for_write(
    name: str, readings: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Build the same table as ``build_stored_table``, prepared for a direct warehouse write.

    Fact rows are deduplicated in the tasks that write their date partitions, so both steps share
    one shuffle. The extra ``TASK_ID`` column signals this to the warehouse and is not stored.
    """
    if name != FACT:
        return build_stored_table(name, readings, clock)
    readings_with_task = with_date_task(readings, "station_id", "observation_time")
    return build_station_fact(readings_with_task, clock, [*TIE_BREAKERS[name], TASK_ID])


def build_star_tables(
    station_readings: DataFrame, weather_readings: DataFrame, clock: datetime
) -> dict[str, DataFrame]:
    """Build the three gold tables, keyed by name and ready to write."""
    sources = {
        DIM_STATION: station_readings,
        DIM_WEATHER: weather_readings,
        FACT: station_readings,
    }
    return {
        name: build_table_for_write(name, readings, clock)
        for name, readings in sources.items()
    }


def build_star_from_silver(
    warehouse: Warehouse,
    clock: datetime,
    silver_paths: Mapping[Feed, str] | None = None,
) -> dict[str, DataFrame]:
    """Build the gold tables from the lake's silver layer or committed data at ``silver_paths``."""

    def load_silver(feed: Feed) -> DataFrame:
        if feed in (silver_paths or {}):
            return files.read_committed_parquet(
                warehouse.spark, silver_paths[feed], feed.silver_schema
            )
        return read_silver(warehouse.spark, warehouse.lake_root, feed)

    return build_star_tables(load_silver(BIKE), load_silver(WEATHER), clock)


def join_stations(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Left join station attributes to the fact table; a null or unknown station gets nulls."""
    joined = lookup_join(fact, dim_station, "station_id", "left")
    return joined.select(*fact.columns, *dim_station.drop("station_id").columns)


def join_weather(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Left join weather to the fact table on ``join_hour``, without forward filling.

    The dimension has one row per hour regardless of network size, so it is broadcast to avoid
    shuffling the fact table.
    """
    joined = fact.join(broadcast(dim_weather), "join_hour", "left")
    return joined.select(*fact.columns, *dim_weather.drop("join_hour").columns)


def rebuild_gold(
    spark: SparkSession,
    lake_root: str,
    namespace: str,
    clock: datetime,
    silver_paths: Mapping[Feed, str] | None = None,
) -> Warehouse:
    """Rebuild the star schema from all silver data and publish it in ``namespace``.

    Reads the lake's silver tables unless ``silver_paths`` overrides them. Any error fails the job
    and leaves the previous tables in place; a retry from any session completes the load.
    """
    validate_required_args(lake_root=lake_root, namespace=namespace, clock=clock)
    warehouse = Warehouse(spark, lake_root, namespace)
    warehouse.publish(build_star_from_silver(warehouse, clock, silver_paths))
    return warehouse


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table joined to both dimensions."""
    fact = warehouse.read(FACT).drop("gold_loaded_at")
    with_stations = join_stations(fact, warehouse.read(DIM_STATION))
    return join_weather(with_stations, warehouse.read(DIM_WEATHER))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, null key count, hour range and control total per published table.

    The control totals are docks, bikes, and hours with a known weather condition.
    """
    is_station_null = col("station_id").isNull()
    hour = col("join_hour")

    def summarize(
        name: str, is_null_key: Column, hour_col: Column, control_total: Column
    ) -> DataFrame:
        return warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(is_null_key).alias("null_key_rows"),
            F.min(hour_col).alias("first_hour"),
            F.max(hour_col).alias("last_hour"),
            control_total.alias("control_total"),
        )

    summaries = [
        summarize(
            DIM_STATION,
            is_station_null,
            lit(None).cast("timestamp_ntz"),
            total("total_docks"),
        ),
        summarize(DIM_WEATHER, hour.isNull(), hour, count("weather_condition")),
        summarize(FACT, is_station_null | hour.isNull(), hour, total("total_bikes")),
    ]
    return reduce(DataFrame.unionByName, summaries)
