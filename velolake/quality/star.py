"""Completeness and accuracy checks for the hourly star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    struct,
)

from velolake.functions import masks
from velolake.functions.parsing import all_not_null
from velolake.functions.stock import is_stressed
from velolake.functions.times import date_of, hours_between
from velolake.operators.joins import broadcast_if_small, lookup_join
from velolake.plans.gold import STATION_HOUR, STATION_RECENCY, with_join_hour
from velolake.plans.hourly import station_time_window
from velolake.session import materialize


def compute_coverage(
    station_readings: DataFrame, weather_readings: DataFrame
) -> DataFrame:
    """Compute each station's observed hours, gaps and hours with no matching weather."""

    def build_daily_masks(
        readings: DataFrame, mask_column: str, *keys: str
    ) -> DataFrame:
        observation_time = col("observation_time")
        grouped = readings.groupBy(*keys, date_of(observation_time).alias("date"))
        return grouped.agg(masks.hour_mask(observation_time).alias(mask_column))

    date, observed_mask = col("date"), col("seen")
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    prev_last_hour = lag(last_hour).over(Window.partitionBy("station_id").orderBy(date))
    longest_gap = greatest(
        hours_between(prev_last_hour, first_hour) - 1, masks.longest_hole(observed_mask)
    )
    observed_hours = F.sum(bit_count(observed_mask))
    span_hours = coalesce(
        hours_between(F.min(first_hour), F.max(last_hour)) + 1, lit(0)
    )
    unmatched_mask = masks.mask_difference(observed_mask, coalesce("reported", lit(0)))
    weather_masks = build_daily_masks(weather_readings, "reported")
    return (
        lookup_join(
            build_daily_masks(station_readings, "seen", "station_id"),
            weather_masks,
            "date",
            "left",
        )
        .withColumn("first_hour", masks.first_hour(date, observed_mask))
        .withColumn("last_hour", masks.last_hour(date, observed_mask))
        .withColumn("longest_gap", longest_gap)
        .groupBy("station_id")
        .agg(
            observed_hours.alias("observed_hours"),
            F.min(first_hour).alias("first_hour"),
            F.max(last_hour).alias("last_hour"),
            (span_hours - observed_hours).alias("missing_hours"),
            F.max("longest_gap").alias("longest_gap_hours"),
            F.sum(bit_count(unmatched_mask)).alias("hours_without_weather"),
            bool_or(date.isNull()).alias("has_null_hour"),
        )
    )


def find_deduplication_conflicts(readings: DataFrame) -> DataFrame:
    """Find station-hours with conflicting bike counts, flagging stress hidden by deduplication.

    Conflicts are rare, so a first pass over a few columns finds them before full rows are read.
    """
    observations = with_join_hour(
        readings.filter(all_not_null("station_id", "observation_time"))
    )
    min_max_aggs = [
        F.min("nb_bikes").alias("min_bikes"),
        F.max("nb_bikes").alias("max_bikes"),
    ]
    conflicts = (
        observations.groupBy(*STATION_HOUR)
        .agg(*min_max_aggs)
        .filter("min_bikes < max_bikes")
    )
    conflicts = broadcast_if_small(materialize(conflicts.select(*STATION_HOUR)))

    is_latest_stressed = is_stressed(col("kept.nb_bikes"), col("kept.nb_docks"))
    return (
        observations.join(conflicts, list(STATION_HOUR), "left_semi")
        .groupBy(*STATION_HOUR)
        .agg(
            count("*").alias("readings"),
            count_distinct("observation_time").alias("stamps"),
            *min_max_aggs,
            bool_or(is_stressed(col("nb_bikes"), col("nb_docks"))).alias("saw_stress"),
            F.max(struct(*STATION_RECENCY)).alias("kept"),
        )
        .withColumn("kept_bikes", col("kept.nb_bikes"))
        .withColumn("hides_stress", col("saw_stress") & ~is_latest_stressed)
        .drop("saw_stress", "kept")
    )


def find_stuck_counters(
    station_hours: DataFrame, min_observed_hours: int = 12, min_span_hours: int = 24
) -> DataFrame:
    """Find runs of unchanged counts at stations that are neither empty nor full.

    A run must contain at least ``min_observed_hours`` station-hours and span at least
    ``min_span_hours``. Missing hours do not end a run.
    """
    station_window = station_time_window()
    counts = struct("nb_bikes", "nb_docks")
    return (
        station_hours.withColumn(
            "moved", ~counts.eqNullSafe(lag(counts).over(station_window))
        )
        .withColumn("run", count_if("moved").over(station_window))
        .filter("nb_bikes > 0 AND nb_bikes < nb_docks")
        .groupBy("station_id", "run")
        .agg(
            F.min("join_hour").alias("first_hour"),
            F.max("join_hour").alias("last_hour"),
            count("*").alias("observed_hours"),
            F.max("nb_bikes").alias("total_bikes"),
        )
        .filter(col("observed_hours") >= min_observed_hours)
        .filter(hours_between(col("first_hour"), col("last_hour")) >= min_span_hours)
        .drop("run")
    )
