"""Live operational views: the station board, weather-enriched stress, and the occupancy heatmap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from velolake.functions.geo import map_cell
from velolake.functions.parsing import all_not_null
from velolake.functions.stock import stress_state
from velolake.functions.times import date_of, add_hours
from velolake.operators.joins import lookup_join
from velolake.operators.latest import latest_per_key
from velolake.plans import gold
from velolake.plans.hourly import filter_valid_observations
from velolake.sources.dated import DATE_COLUMN, DatedTable
from velolake.streaming.runner import recompute_affected_dates, build_stream_writer

WINDOW_HOURS = 3

BOARD_SCHEMA = (
    "station_id string, observation_time timestamp_ntz, nb_bikes int, nb_e_bikes int, "
    "nb_empty_docks int, nb_docks int, state string"
)
STRESS_WEATHER_SCHEMA = (
    "station_id string, observation_time timestamp_ntz, state string, "
    "weather_time timestamp_ntz, weather_condition string, temperature_celsius double"
)
OCCUPANCY_SCHEMA = (
    "window_start timestamp_ntz, lat_cell bigint, lon_cell bigint, observations bigint, "
    "empty_observations bigint, occupancy double"
)


def build_station_board(readings: DataFrame) -> DataFrame:
    """Return each station's latest counts and state, ignoring rows timestamped after ``processed_at``."""
    valid_readings = readings.filter(
        all_not_null("station_id", "nb_bikes", "nb_docks")
        & (col("observation_time") <= col("processed_at"))
    )
    state = coalesce(
        when(col("nb_docks") == 0, "closed"),
        stress_state(col("nb_bikes"), col("nb_docks")),
        when(col("nb_empty_docks") == 0, "blocked").otherwise("open"),
    )
    latest = gold.latest_per_station(valid_readings).withColumn("state", state)
    return latest.select(StructType.fromDDL(BOARD_SCHEMA).names)


def write_station_board(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Overwrite ``path`` with the station board on each batch. Streaming state is one row per station."""
    writer = build_stream_writer(
        build_station_board(readings), checkpoint, every
    ).outputMode("complete")
    return writer.foreachBatch(
        lambda board, _: board.write.parquet(path, "overwrite")
    ).start()


def stress_weather_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the output table for ``keep_stress_weather``."""
    return DatedTable(
        spark, path, StructType.fromDDL(STRESS_WEATHER_SCHEMA), "observation_time"
    )


def keep_stress_weather(
    station_readings: DataFrame,
    weather_readings: DataFrame,
    table: DatedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of empty or full observations joined to the latest weather in their hour.

    Both streams share one history table, so new data on either side recomputes the join for its date.
    """
    observation_columns = ["station_id", "observation_time", "state"]
    stressed = (
        filter_valid_observations(station_readings)
        .withColumn("state", stress_state(col("nb_bikes"), col("nb_docks")))
        .filter(all_not_null("state"))
        .select(observation_columns)
    )
    valid_weather = weather_readings.filter(all_not_null("observation_time")).select(
        *gold.WEATHER_RECENCY
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # Weather rows have a null station_id and state, so they deduplicate to one row per hour.
        hourly = gold.with_join_hour(df).withColumn(
            "moment", expr("if(state IS NULL, join_hour, observation_time)")
        )
        latest = latest_per_key(
            hourly, ["station_id", "state", "moment"], gold.WEATHER_RECENCY
        )
        return latest.select(df.columns)

    def update_table(history: DataFrame, _batch_id: int) -> None:
        hourly = gold.with_join_hour(history)
        weather = hourly.filter("state IS NULL").select(
            "join_hour",
            col("observation_time").alias("weather_time"),
            "weather_condition",
            "temperature_celsius",
        )
        observations = hourly.filter("state IS NOT NULL").select(
            *observation_columns, "join_hour"
        )
        table.replace_dates(lookup_join(observations, weather, "join_hour", "left"))

    combined = stressed.unionByName(valid_weather, allowMissingColumns=True)
    return recompute_affected_dates(
        combined, deduplicate, update_table, checkpoint, every
    )


def occupancy_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the output table for ``keep_cell_occupancy``."""
    return DatedTable(spark, path, StructType.fromDDL(OCCUPANCY_SCHEMA), "window_start")


def keep_cell_occupancy(
    readings: DataFrame, table: DatedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain occupancy per map cell over three-hour windows that slide hourly, ignoring duplicates.

    A row from just after midnight is also stored in the previous day's partition, where its earlier
    windows start, so that each date can be recomputed independently.
    """
    dedup_columns = (
        "station_id",
        "observation_time",
        "latitude",
        "longitude",
        "nb_bikes",
        "nb_docks",
    )
    time = col("observation_time")
    window_dates = array(date_of(add_hours(time, 1 - WINDOW_HOURS)), date_of(time))
    dated = (
        filter_valid_observations(readings)
        .filter(all_not_null("latitude", "longitude"))
        .select(
            *dedup_columns, explode(array_distinct(window_dates)).alias(DATE_COLUMN)
        )
    )

    def update_table(history: DataFrame, _batch_id: int) -> None:
        hourly = (
            gold.with_join_hour(history)
            .groupBy(
                DATE_COLUMN,
                "join_hour",
                map_cell(col("latitude")).alias("lat_cell"),
                map_cell(col("longitude")).alias("lon_cell"),
            )
            .agg(
                count("*").alias("observations"),
                count_if(col("nb_bikes") == 0).alias("empty_observations"),
                F.sum("nb_bikes").alias("bikes"),
                F.sum("nb_docks").alias("docks"),
            )
        )
        table.replace_dates(
            hourly.withColumn("lead", explode(lit(list(range(WINDOW_HOURS)))))
            .withColumn("window_start", add_hours(col("join_hour"), -col("lead")))
            .filter(date_of(col("window_start")) == col(DATE_COLUMN))
            .groupBy("window_start", "lat_cell", "lon_cell")
            .agg(
                F.sum("observations").alias("observations"),
                F.sum("empty_observations").alias("empty_observations"),
                (F.sum("bikes") / F.sum("docks")).alias("occupancy"),
            )
        )

    return recompute_affected_dates(
        dated, lambda df: df.distinct(), update_table, checkpoint, every, DATE_COLUMN
    )
