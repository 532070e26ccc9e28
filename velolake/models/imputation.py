"""Impute station stock for hours with missing observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    lit,
    second,
    sequence,
    when,
)

from velolake.functions.times import hours_between, add_hours
from velolake.functions.weather import ADVERSE
from velolake.models.habits import (
    MEASURES,
    estimate_adverse_ratio,
    fit_baselines,
    adverse_ratio_aggregates,
    with_baselines,
    with_local_slot,
    downweight_outliers,
)
from velolake.plans.gold import STATION_HOUR
from velolake.plans.hourly import station_time_window, with_flow, with_weather
from velolake.session import kept_in_place, materialize


def fill_gaps(
    hours: DataFrame, dim_weather: DataFrame, longest_span: int = 24
) -> DataFrame:
    """Return ``imputed_bikes`` for gaps between observations up to ``longest_span`` hours apart.

    Stock is modelled as a random walk conditioned on both ends of the gap (a Brownian bridge). It
    follows the station's baseline drift, and the residual is distributed across the hours based on
    their baseline turnover. Adverse weather scales down both drift and variance.
    """
    hour = col("join_hour")
    station_window = station_time_window()
    observed_df = with_flow(hours).select(
        *STATION_HOUR,
        "nb_bikes",
        "next_hour",
        *MEASURES,
        lead(hour).over(station_window).alias("closing_hour"),
        lead("nb_bikes").over(station_window).alias("closing_bikes"),
    )
    with kept_in_place(observed_df):
        changes = downweight_outliers(observed_df.filter("net_change IS NOT NULL"))
        flows = with_weather(with_local_slot(changes), dim_weather)
        with kept_in_place(
            fit_baselines(flows, *adverse_ratio_aggregates(col("net_change")))
        ) as baselines:
            return materialize(
                _interpolate_gaps(observed_df, baselines, dim_weather, longest_span)
            )


def is_held_out() -> Column:
    """Flag a pseudo-random 10% of station-hours using the seconds of the observation timestamp."""
    return second("observation_time") % 10 == 3


def impute_with_holdout(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Hold out 10% of the hours, impute all gaps, and add ``actual_bikes`` for held-out rows."""
    hours = materialize(
        hours.drop("nb_empty_docks", "nb_docks", "state", "utilization_pct")
    )
    holdout_df = hours.filter(is_held_out()).withColumnRenamed(
        "nb_bikes", "actual_bikes"
    )
    return (
        fill_gaps(hours.filter(~is_held_out()), dim_weather)
        .join(holdout_df, list(STATION_HOUR), "left")
        .select(*STATION_HOUR, "actual_bikes", "imputed_bikes")
    )


def _interpolate_gaps(
    observed_df: DataFrame,
    baselines: DataFrame,
    dim_weather: DataFrame,
    longest_span: int,
) -> DataFrame:
    hour = col("join_hour")
    gap_hours = (
        observed_df.filter("closing_hour > next_hour")
        .withColumns(
            {"opening_hour": hour, "span": hours_between(hour, col("closing_hour"))}
        )
        .filter(col("span") <= longest_span)
        .withColumn("step", explode(sequence(lit(1), "span")))
        .withColumn("join_hour", add_hours(hour, col("step")))
    )
    features_df = with_baselines(
        with_weather(with_local_slot(gap_hours), dim_weather), baselines
    )

    weather_factor = when(
        col("weather_class") == ADVERSE, estimate_adverse_ratio(baselines)
    ).otherwise(1.0)
    drift = weather_factor * col("usual_net_change")
    variance = (
        weather_factor * (col("usual_turnover") + col("adjacent_turnover") + 0.5) ** 2
    )
    gap_window = Window.partitionBy("station_id", "opening_hour")
    running_window = gap_window.orderBy("step")
    residual = col("closing_bikes") - (col("nb_bikes") + F.sum(drift).over(gap_window))
    variance_fraction = F.sum(variance).over(running_window) / F.sum(variance).over(
        gap_window
    )
    estimate = (
        col("nb_bikes")
        + F.sum(drift).over(running_window)
        + variance_fraction * residual
    )
    return (
        features_df.withColumn("imputed_bikes", greatest(estimate, lit(0.0)))
        .filter("step < span")
        .select(*STATION_HOUR, "imputed_bikes")
    )
