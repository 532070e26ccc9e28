"""Availability metrics computed from all observations, not just the latest in each hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    inline,
    lead,
    least,
    lit,
    pmod,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from velolake.functions.aggregates import total, trailing_days_window
from velolake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    date_of,
    epoch_micros,
)
from velolake.plans.gold import STATION_HOUR, last_per_stamp, with_join_hour
from velolake.plans.hourly import filter_valid_observations, station_time_window

MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MAX_HOLD_MICROS = 3 * MICROS_PER_HOUR

# 2**14 hashes per sketch: exact up to 16,384 stations, and a standard error of 0.8% beyond.
SKETCH_LOG_SIZE = 14


def time_in_state(readings: DataFrame) -> DataFrame:
    """Compute observed, empty and full seconds and time-weighted stock per station and UTC date.

    Each observation is carried forward until the next, for at most three hours. Duplicate
    timestamps are dropped map-side and the remaining rows are pre-aggregated by station-hour,
    which limits skew from high-volume stations. Only the last observation of each hour needs
    the station-wide window to find its end time.
    """
    start = col("start")
    hour_window = Window.partitionBy(*STATION_HOUR).orderBy(start)
    is_last_in_hour = col("held").isNull()
    hourly_df = (
        with_join_hour(last_per_stamp(filter_valid_observations(readings)))
        .withColumn("start", epoch_micros(col("observation_time")))
        .withColumn("held", lead(start).over(hour_window) - start)
        .groupBy(*STATION_HOUR)
        .agg(
            *(
                total(value).alias(name)
                for name, value in _time_weighted_measures(col("held")).items()
            ),
            F.min(start).alias("first_start"),
            F.max(start).alias("start"),
            F.max(when(is_last_in_hour, col("nb_bikes"))).alias("nb_bikes"),
            F.max(when(is_last_in_hour, col("nb_docks"))).alias("nb_docks"),
        )
    )

    end = least(
        lead("first_start").over(station_time_window()), start + MAX_HOLD_MICROS
    )
    next_midnight = start - pmod(start, lit(MICROS_PER_DAY)) + MICROS_PER_DAY
    same_day_measures = _time_weighted_measures(least("end", next_midnight) - start)
    next_day_measures = _time_weighted_measures(col("end") - next_midnight)
    service_date = date_of(col("join_hour"))
    day_segments = array(
        struct(
            service_date.alias("service_date"),
            *(
                (col(name) + value).alias(name)
                for name, value in same_day_measures.items()
            ),
        ),
        struct(
            date_add(service_date, 1).alias("service_date"),
            *(value.alias(name) for name, value in next_day_measures.items()),
        ),
    )
    return (
        hourly_df.withColumn("end", end)
        .select("station_id", inline(day_segments))
        .filter("covered > 0")
        .groupBy("station_id", "service_date")
        .agg(
            *(
                (F.sum(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
                for name in ("covered", "empty", "full")
            ),
            (F.sum("stock") / F.sum("covered")).alias("mean_bikes"),
        )
    )


def _time_weighted_measures(duration_micros: Column) -> dict[str, Column]:
    """Return a row's contribution to each measure, weighted by ``duration_micros``."""
    bikes = col("nb_bikes")
    return {
        "covered": duration_micros,
        "empty": when(bikes == 0, duration_micros).otherwise(0),
        "full": when(bikes == col("nb_docks"), duration_micros).otherwise(0),
        "stock": duration_micros * bikes.cast("double"),
    }


def build_starvation_sketches(readings: DataFrame) -> DataFrame:
    """Build a compact, mergeable sketch per date of the stations that reported no bikes.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect it.
    """
    return (
        filter_valid_observations(readings)
        .filter("nb_bikes = 0")
        .groupBy(date_of(col("observation_time")).alias("service_date"))
        .agg(
            count("*").alias("starved_readings"),
            theta_sketch_agg(xxhash64("station_id"), SKETCH_LOG_SIZE).alias("stations"),
        )
    )


def count_starved_stations(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct starved stations from the sketches.

    The windows run in a single task, but read only one bounded-size sketch per date regardless
    of network size.
    """
    sketch_union = theta_union_agg("stations", SKETCH_LOG_SIZE)
    sketches_by_period = {
        "stations_day": col("stations"),
        "stations_7d": sketch_union.over(trailing_days_window("service_date", 7)),
        "stations_to_date": sketch_union.over(Window.orderBy("service_date")),
    }
    estimates = {
        name: theta_sketch_estimate(sketch)
        for name, sketch in sketches_by_period.items()
    }
    return sketches.withColumns(estimates).drop("stations")
