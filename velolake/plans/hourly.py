"""Base DataFrames for the analyses and models.

*Station-hours* are fact rows with a station, an hour and valid counts. A *flow hour* is a
station-hour that directly follows another; its change in stock is a proxy for trips, which the
feeds do not provide.

A station has at most 8,784 station-hours a year regardless of how many rows it sends, and
deduplication starts on the map side. Windows partitioned by station therefore have no hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from velolake.functions.geo import is_valid_position
from velolake.functions.parsing import all_not_null
from velolake.functions.stock import (
    EMPTY,
    FULL,
    positive_part,
    stress_state,
    utilization_pct,
)
from velolake.functions.times import is_weekend, tumbling_hour_window
from velolake.functions.weather import ADVERSE_CONDITIONS, weather_class
from velolake.operators.latest import latest_per_key
from velolake.operators.locality import estimate_sort_partitions
from velolake.plans import gold
from velolake.plans.silver import COUNTER_PROPERTIES
from velolake.session import get_shuffle_partitions
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.warehouse import Warehouse

SLOT_KEYS = ("station_id", "hour_of_day", "is_weekend")

_PREVIOUS_COUNTS = {
    "previous_bikes": "nb_bikes",
    "previous_docks": "nb_docks",
    "previous_empty_docks": "nb_empty_docks",
    "previous_e_bikes": "nb_e_bikes",
    "previous_standard_bikes": "nb_standard_bikes",
}


def station_time_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour."""
    return Window.partitionBy("station_id").orderBy("join_hour")


def station_hours(readings: DataFrame) -> DataFrame:
    """Return the latest row per station and hour, with its ``state``: ``empty``, ``full`` or null.

    An hour is dropped if that row has a null bike or dock count, or if the station is closed
    (0 bikes and 0 docks).
    """
    bikes = col("nb_bikes")
    docks = col("nb_docks")
    valid_readings = readings.filter(all_not_null("station_id", "observation_time"))
    return (
        gold.latest_per_station_hour(
            valid_readings, without=gold.STATION_LOCATION_COLUMNS
        )
        .filter(all_not_null("nb_bikes", "nb_docks") & ((bikes != 0) | (docks != 0)))
        .select(
            *gold.STATION_HOUR,
            "observation_time",
            *COUNTER_PROPERTIES,
            stress_state(bikes, docks).alias("state"),
            utilization_pct(bikes, docks).alias("utilization_pct"),
        )
    )


def station_hours_from_fact(fact: DataFrame) -> DataFrame:
    """Derive ``station_hours`` from a published fact table without a shuffle.

    The fact table has no ``nb_docks``, so reports that need hourly capacity cannot use the result.
    """
    is_empty = col("is_station_empty")
    is_full = col("is_station_full")
    has_required_values = all_not_null(
        *gold.STATION_HOUR, "total_bikes", "utilization_pct"
    )
    return fact.filter(has_required_values & ~(is_empty & is_full)).select(
        *gold.STATION_HOUR,
        col("exact_observation_time").alias("observation_time"),
        col("total_bikes").alias("nb_bikes"),
        "nb_standard_bikes",
        "nb_e_bikes",
        "nb_empty_docks",
        when(is_empty, EMPTY).when(is_full, FULL).alias("state"),
        "utilization_pct",
    )


def publish_hours(
    readings: DataFrame, warehouse: Warehouse, num_buckets: int | None = None
) -> DataFrame:
    """Publish station-hours bucketed by station, by default with one bucket per shuffle partition.

    Reports that read the result skip their two initial shuffles.
    """
    num_buckets = num_buckets or get_shuffle_partitions(warehouse.spark)
    hours = station_hours(readings)
    return warehouse.publish_bucketed(
        "station_hours", hours, gold.STATION_HOUR, num_buckets
    )


def filter_valid_observations(readings: DataFrame) -> DataFrame:
    """Keep silver rows with a station, an observation time, a bike count and at least one dock."""
    return readings.filter(
        all_not_null("station_id", "observation_time", "nb_bikes")
        & (col("nb_docks") > 0)
    )


def with_flow(hours: DataFrame) -> DataFrame:
    """Add the previous hour's counts and the hourly deltas, which are null outside flow hours.

    The deltas are proxies for trips: a hire and a return in the same hour cancel out, and truck
    rebalancing is indistinguishable from rider activity.
    """
    if num_partitions := estimate_sort_partitions(hours):
        hours = hours.repartition(num_partitions, "station_id")
    window = station_time_window()
    input_columns = hours.columns
    count_columns = {
        name: source
        for name, source in _PREVIOUS_COUNTS.items()
        if source in input_columns
    }
    lag_columns = {"previous_hour": "join_hour", **count_columns}
    is_consecutive = tumbling_hour_window(col("previous_hour"))["end"].eqNullSafe(
        col("join_hour")
    )
    # Compute hour end times after the window to keep them out of its shuffle and sort.
    lagged = (
        hours.withColumns(
            {name: lag(source).over(window) for name, source in lag_columns.items()}
        )
        .withColumn("next_hour", tumbling_hour_window(col("join_hour"))["end"])
        .withColumn("is_flow_hour", is_consecutive)
        .select(
            *dict.fromkeys(
                [*input_columns, "next_hour", "is_flow_hour", *count_columns]
            )
        )
    )
    masked = lagged.withColumns(
        {name: when(col("is_flow_hour"), col(name)) for name in count_columns}
    )

    def compute_decrease(previous_column: str) -> Column:
        return col(previous_column).cast("bigint") - col(
            _PREVIOUS_COUNTS[previous_column]
        )

    net_change = -compute_decrease("previous_bikes")
    return masked.withColumns(
        {
            "net_change": net_change,
            "departures": positive_part(compute_decrease("previous_bikes")),
            "arrivals": positive_part(net_change),
            "turnover": F.abs(net_change),
            "e_bike_departures": positive_part(compute_decrease("previous_e_bikes")),
            "standard_departures": positive_part(
                compute_decrease("previous_standard_bikes")
            ),
        }
    )


def flow_hours(hours: DataFrame) -> DataFrame:
    """Return only the flow hours, with the columns added by ``with_flow``."""
    return with_flow(hours).filter("is_flow_hour")


def with_slot(hours: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and ``is_weekend`` in UTC, the time columns of ``SLOT_KEYS``."""
    hour = col("join_hour")
    return hours.withColumns(
        {"hour_of_day": F.hour(hour), "is_weekend": is_weekend(hour)}
    )


def with_weather(
    df: DataFrame,
    dim_weather: DataFrame,
    adverse_conditions: Sequence[str] = ADVERSE_CONDITIONS,
) -> DataFrame:
    """Join the weather dimension on ``join_hour`` and add ``weather_class``."""
    joined = gold.join_weather(df, dim_weather)
    return joined.withColumn(
        "weather_class", weather_class(col("weather_condition"), adverse_conditions)
    )


def filter_valid_positions(stations: DataFrame) -> DataFrame:
    """Keep only rows with valid coordinates."""
    return stations.filter(is_valid_position(col("latitude"), col("longitude")))


def latest_station_locations(readings: DataFrame) -> DataFrame:
    """Return each station's latest name and position. Counters are not needed as tie-breakers.

    A station has few distinct locations, so grouping by them first leaves very few rows to sort.
    """
    location_columns = ("station_name", "latitude", "longitude")
    locations = (
        readings.filter(all_not_null("station_id"))
        .groupBy("station_id", *location_columns)
        .agg(F.max("observation_time").alias("last_seen"))
    )
    return latest_per_key(
        locations, ["station_id"], ["last_seen", *location_columns]
    ).drop("last_seen")


def latest_station_positions(readings: DataFrame) -> DataFrame:
    """Return each station's latest position, omitting stations where it is invalid."""
    return filter_valid_positions(latest_station_locations(readings)).drop(
        "station_name"
    )


def latest_located_stations(readings: DataFrame) -> DataFrame:
    """Return the full latest row for each station whose latest position is valid."""
    return filter_valid_positions(
        gold.latest_per_station(readings.filter(all_not_null("station_id")))
    )


class History(Extract):
    """Base DataFrames, derived lazily from the silver tables in a data directory."""

    @property
    def readings(self) -> DataFrame:
        """The silver station rows."""
        return self.silver(BIKE)

    @property
    def hours(self) -> DataFrame:
        """The station-hours."""
        return station_hours(self.readings)

    @property
    def weather(self) -> DataFrame:
        """The weather dimension."""
        return gold.weather_dimension(self.silver(WEATHER))

    @property
    def positions(self) -> DataFrame:
        """The latest position of each station, where valid."""
        return latest_station_positions(self.readings)
