"""Individual pipeline steps, run against a data directory.

Use these to debug a silver or gold value by comparing a step's input with its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from velolake.functions import parsing, stock, times
from velolake.plans import gold, landing, silver
from velolake.plans.trial import (
    RUN_CLOCK,
    create_scratch_lake,
    create_scratch_warehouse,
)
from velolake.sources import bronze
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER, Feed
from velolake.sources.silver_tables import SilverTable

_STOCK_COLUMNS = ("station_id", "observation_time", "nb_bikes", "nb_docks")


def scan_bike_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station records from landed JSON files, with a property count per record."""
    return _land_and_scan(Extract(spark, data_dir), BIKE).select(
        "id",
        "commonname",
        "lat",
        "lon",
        array_size("additionalproperties").alias("properties"),
    )


def scan_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weather records from landed JSON files, with a condition count per record."""
    return _land_and_scan(Extract(spark, data_dir), WEATHER).select(
        "dt", "name", "main.*", "wind.*", array_size("weather").alias("conditions")
    )


def silver_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bronze station records without writing them."""
    return silver.flatten_stations(Extract(spark, data_dir).bronze(BIKE), RUN_CLOCK)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bronze weather records without writing them."""
    return silver.flatten_weather(Extract(spark, data_dir).bronze(WEATHER), RUN_CLOCK)


def write_silver_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flattened station records to a scratch silver table and read them back."""
    return SilverTable(spark, create_scratch_lake(spark), BIKE).replace(
        silver_bike(spark, data_dir)
    )


def scan_silver_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver station history with its declared schema."""
    return Extract(spark, data_dir).silver(BIKE)


def publish_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and query each table's row count through the SQL catalog."""
    data = Extract(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    tables = gold.build_star_tables(data.silver(BIKE), data.silver(WEATHER), RUN_CLOCK)
    warehouse.publish(tables)
    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {warehouse.namespace}.{name}"
        for name in tables
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def dedup_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each station."""
    return gold.latest_per_station(Extract(spark, data_dir).silver(BIKE))


def dedup_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each station and hour."""
    return gold.latest_per_station_hour(Extract(spark, data_dir).silver(BIKE))


def dedup_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather row for each hour."""
    return gold.latest_weather_per_hour(Extract(spark, data_dir).silver(WEATHER))


def flag_station_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``is_station_empty`` for each silver station row."""
    flag = stock.is_empty(col("nb_bikes"))
    return (
        Extract(spark, data_dir)
        .silver(BIKE)
        .select(*_STOCK_COLUMNS, flag.alias("is_station_empty"))
    )


def flag_station_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``is_station_full`` for each silver station row."""
    flag = stock.is_full(col("nb_bikes"), col("nb_docks"))
    return (
        Extract(spark, data_dir)
        .silver(BIKE)
        .select(*_STOCK_COLUMNS, flag.alias("is_station_full"))
    )


def utilization_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilization percentage for each silver station row."""
    utilization = stock.utilization_pct(col("nb_bikes"), col("nb_docks"))
    return (
        Extract(spark, data_dir)
        .silver(BIKE)
        .select(*_STOCK_COLUMNS, utilization.alias("utilization_pct"))
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver station row to its gold hour bucket."""
    readings = Extract(spark, data_dir).silver(BIKE)
    return gold.with_join_hour(readings.select("station_id", "observation_time"))


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver station row's load time and its gold audit timestamp."""
    gold_loaded_at = times.audit_timestamp(RUN_CLOCK).alias("gold_loaded_at")
    return (
        Extract(spark, data_dir)
        .silver(BIKE)
        .select("station_id", "processed_at", gold_loaded_at)
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather record's epoch seconds and the converted timestamp."""
    observation_time = times.epoch_to_timestamp(col("dt")).alias("observation_time")
    return Extract(spark, data_dir).bronze(WEATHER).select("dt", observation_time)


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested measures from each weather record."""
    records = Extract(spark, data_dir).bronze(WEATHER)
    return records.select(
        "dt",
        parsing.nested_field(col("main"), "temp").alias("temp"),
        parsing.nested_field(col("main"), "humidity").alias("humidity"),
        parsing.nested_field(col("wind"), "speed").alias("speed"),
    )


def first_element_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first condition from each weather record."""
    first_condition = parsing.first_element_field(col("weather"), "main").alias(
        "weather_condition"
    )
    return Extract(spark, data_dir).bronze(WEATHER).select("dt", first_condition)


def property_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw bike count and timestamp strings from each station record."""
    properties = col("additionalproperties")
    key = silver.COUNTER_PROPERTIES["nb_bikes"]
    records = Extract(spark, data_dir).bronze(BIKE)
    return records.select(
        "id",
        parsing.property_lookup(properties, key).alias("count_text"),
        parsing.property_lookup(properties, key, "modified").alias("stamp_text"),
    )


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station record's bike count before and after parsing."""
    parsed = parsing.lenient_int(col("count_text")).alias("nb_bikes")
    return property_lookup(spark, data_dir).select("id", "count_text", parsed)


def lenient_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station record's timestamp before and after parsing."""
    parsed = parsing.lenient_timestamp(col("stamp_text")).alias("observation_time")
    return property_lookup(spark, data_dir).select("id", "stamp_text", parsed)


def _land_and_scan(data: Extract, feed: Feed) -> DataFrame:
    lake_root = create_scratch_lake(data.spark)
    landing.land_feed(data.polls(feed), lake_root, feed)
    return bronze.read_records(data.spark, lake_root, feed)
