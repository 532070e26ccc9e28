"""Truck visit detection and morning stock targets, derived from hourly station history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    element_at,
    expr,
    min_by,
    sort_array,
    when,
)

from velolake.functions.stock import is_stressed, is_rebalancing_jump
from velolake.functions.times import date_of, day_type, hours_between
from velolake.plans.hourly import with_flow


def detect_truck_visits(hours: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Infer truck visits from stock jumps, with the hours until the station was next stressed."""
    hour = col("join_hour")
    net_change = col("net_change")
    lookahead_window = Window.partitionBy("station_id").orderBy(hour.desc())
    next_stress = F.min(when(col("state").isNotNull(), hour)).over(lookahead_window)
    hours_to_stress = hours_between(hour, col("next_stress"))
    return (
        with_flow(hours)
        .withColumn("is_visit", is_rebalancing_jump(net_change, col("nb_docks")))
        .filter("is_visit OR state IS NOT NULL")
        .withColumn("next_stress", next_stress)
        .filter("is_visit")
        .select(
            "station_id",
            "join_hour",
            "net_change",
            when(net_change > 0, "delivery").otherwise("collection").alias("kind"),
            is_stressed(col("previous_bikes"), col("previous_docks")).alias(
                "was_stressed"
            ),
            when(hours_to_stress <= horizon_hours, hours_to_stress)
            .cast("int")
            .alias("hours_to_stress"),
        )
    )


def compute_morning_targets(
    hours: DataFrame, percentile: int = 90, min_hours: int = 18
) -> DataFrame:
    """Compute the opening bikes and free docks that cover ``percentile``% of a station's days.

    Only dates with at least ``min_hours`` observed hours count. If the two targets together exceed
    the station's capacity, no opening stock is sufficient and it needs a daytime truck visit.
    """

    def nearest_rank_percentile(demand: Column) -> Column:
        rank = ceil(count("*") * percentile / 100).cast("int")
        return element_at(sort_array(collect_list(demand)), rank)

    opening_stock = col("opening")
    daily_stats = (
        hours.groupBy("station_id", date_of(col("join_hour")).alias("date"))
        .agg(
            count("*").alias("observed_hours"),
            min_by("nb_bikes", "join_hour").cast("bigint").alias("opening"),
            F.min("nb_bikes").alias("lowest"),
            F.max("nb_bikes").alias("highest"),
            F.max("nb_docks").alias("capacity"),
        )
        .filter(col("observed_hours") >= min_hours)
    )
    return (
        daily_stats.groupBy("station_id", day_type(col("date")).alias("day_type"))
        .agg(
            count("*").alias("dates"),
            nearest_rank_percentile(opening_stock - col("lowest")).alias(
                "bikes_needed"
            ),
            nearest_rank_percentile(col("highest") - opening_stock).alias(
                "docks_needed"
            ),
            F.max("capacity").alias("capacity"),
        )
        .withColumn(
            "needs_daytime_visit", expr("bikes_needed + docks_needed > capacity")
        )
    )
