"""Bronze to silver: flatten nested records into typed rows, without filtering or shuffling."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from velolake.functions.parsing import (
    first_element_field,
    lenient_int,
    lenient_timestamp,
    nested_field,
    property_lookup,
)
from velolake.functions.times import audit_timestamp, date_of, epoch_to_timestamp
from velolake.session import validate_required_args, run_concurrently
from velolake.sources import bronze, files
from velolake.sources.feeds import BIKE, FEEDS, WEATHER, Feed
from velolake.sources.silver_tables import SilverTable

# Maps each silver counter column to its source station property key.
COUNTER_PROPERTIES = {
    "nb_bikes": "NbBikes",
    "nb_standard_bikes": "NbStandardBikes",
    "nb_e_bikes": "NbEBikes",
    "nb_empty_docks": "NbEmptyDocks",
    "nb_docks": "NbDocks",
}


def flatten_stations(
    records: DataFrame, clock: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten station records, using the bike count's ``modified`` time as the observation time."""
    properties = col("additionalproperties")
    counters = [
        lenient_int(property_lookup(properties, key)).alias(column)
        for column, key in COUNTER_PROPERTIES.items()
    ]
    modified_at = property_lookup(
        properties, COUNTER_PROPERTIES["nb_bikes"], "modified"
    )
    return records.select(
        col("id").alias("station_id"),
        col("commonname").alias("station_name"),
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        *counters,
        lenient_timestamp(modified_at).alias("observation_time"),
        audit_timestamp(clock).alias("processed_at"),
        *keep,
    )


def flatten_weather(
    records: DataFrame, clock: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten weather records without validating ranges or normalizing units and spelling."""
    columns = {
        "observation_time": epoch_to_timestamp(col("dt")),
        "city": col("name"),
        "temperature_celsius": nested_field(col("main"), "temp"),
        "humidity_percent": nested_field(col("main"), "humidity"),
        "wind_speed_m_s": nested_field(col("wind"), "speed"),
        "weather_condition": first_element_field(col("weather"), "main"),
        "processed_at": audit_timestamp(clock),
    }
    return records.withColumns(columns).select(*columns, *keep)


def flatten(
    records: DataFrame,
    feed: Feed,
    clock: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten either feed's records into silver rows, appending the input columns in ``keep``."""
    return {BIKE: flatten_stations, WEATHER: flatten_weather}[feed](
        records, clock, keep
    )


def read_silver(spark: SparkSession, lake_root: str, feed: Feed) -> DataFrame:
    """Read the full silver table for ``feed`` as of the last completed write."""
    return SilverTable(spark, lake_root, feed).read()


def rebuild_feed(
    spark: SparkSession,
    lake_root: str,
    feed: Feed,
    clock: datetime,
    parsed_path: str | None = None,
) -> DataFrame:
    """Fully rebuild one silver table from bronze and return the written table.

    Reads the lake's bronze JSON, unless ``parsed_path`` points to parsed records in Parquet.
    """
    if parsed_path is None:
        records = bronze.read_records(spark, lake_root, feed)
    else:
        records = files.read_parquet(spark, parsed_path, feed.bronze_schema)
    return SilverTable(spark, lake_root, feed).replace(flatten(records, feed, clock))


def rebuild_silver(
    spark: SparkSession,
    lake_root: str,
    clock: datetime,
    parsed_paths: Mapping[Feed, str] | None = None,
) -> DataFrame:
    """Rebuild both silver tables and return a per-date summary of their contents.

    If one feed fails it keeps its old table, the other is still written, and then the job fails.
    """
    validate_required_args(lake_root=lake_root, clock=clock)
    parsed_paths = parsed_paths or {}
    jobs = {
        feed.name: partial(
            rebuild_feed, spark, lake_root, feed, clock, parsed_paths.get(feed)
        )
        for feed in FEEDS
    }
    tables = run_concurrently(spark, jobs)
    return build_silver_report(tables[BIKE.name], tables[WEATHER.name])


def build_silver_report(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Report row count, distinct stations or cities, and time range per table and date."""

    def select_report_columns(
        df: DataFrame, table_name: str, entity_column: str
    ) -> DataFrame:
        return df.select(
            lit(table_name).alias("table_name"),
            col(entity_column).alias("subject"),
            "observation_time",
        )

    return (
        select_report_columns(stations, "silver_bike", "station_id")
        .unionByName(select_report_columns(weather, "silver_weather", "city"))
        .groupBy(
            "table_name", date_of(col("observation_time")).alias("observation_date")
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("subject").alias("subjects"),
            F.min("observation_time").alias("first_observed"),
            F.max("observation_time").alias("last_observed"),
        )
    )
