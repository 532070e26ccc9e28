"""Station stress (empty or full): location, timing, duration and lost demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    product,
    try_divide,
    when,
)

from velolake.functions.aggregates import total, sum_where
from velolake.functions.stock import EMPTY, FULL, positive_part
from velolake.functions.times import next_hour, add_hours
from velolake.operators.latest import top_per_key
from velolake.plans.hourly import (
    SLOT_KEYS,
    flow_hours,
    station_time_window,
    with_flow,
    with_slot,
)


def hotspots(hours: DataFrame, stations: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` stations by stress rate, with a suggested rebalancing action."""
    empty = col("empty_hours")
    full = col("full_hours")
    most_stressed = (
        hours.groupBy("station_id")
        .agg(*_state_counts())
        .withColumn("stress_rate", (empty + full) / col("observed_hours"))
        .orderBy(desc("stress_rate"), "station_id")
        .limit(count)
    )
    action = (
        when(empty > full, "deliver").when(full > empty, "collect").otherwise("watch")
    )
    return (
        stations.select("station_id", "station_name", "latitude", "longitude")
        .join(most_stressed, "station_id")
        .withColumn("action", action)
    )


def top_stressed_stations_by_hour(
    hours: DataFrame, count: int = 10, min_hours: int = 5
) -> DataFrame:
    """Return the top ``count`` stations by empty rate and by full rate for each hour of day."""
    rates = (
        hours.groupBy("station_id", F.hour("join_hour").alias("hour_of_day"))
        .agg(*_state_counts())
        .withColumnsRenamed({"empty_hours": EMPTY, "full_hours": FULL})
        .unpivot(
            ["station_id", "hour_of_day", "observed_hours"],
            [EMPTY, FULL],
            "state",
            "state_hours",
        )
        .filter((col("observed_hours") >= min_hours) & (col("state_hours") > 0))
        .withColumn("state_rate", col("state_hours") / col("observed_hours"))
    )
    order_by = [desc("state_rate"), desc("observed_hours"), "station_id"]
    return top_per_key(
        rates, ["state", "hour_of_day"], order_by, count, "place"
    ).select(
        "state",
        "hour_of_day",
        "place",
        "station_id",
        "observed_hours",
        "state_hours",
        "state_rate",
    )


def find_stress_episodes(hours: DataFrame) -> DataFrame:
    """Find runs of consecutive empty or full hours; ``recovered`` means the end was observed."""
    hour = col("join_hour")
    stressed = (
        hours.withColumn("next_hour", next_hour(hour))
        .withColumn(
            "is_followed", lead(hour).over(station_time_window()) == col("next_hour")
        )
        .filter("state IS NOT NULL")
    )
    # Gaps and islands: the hour minus the row number is constant within an episode.
    row_number = F.row_number().over(
        Window.partitionBy("station_id", "state").orderBy(hour)
    )
    return (
        stressed.withColumn("spell", add_hours(hour, -row_number))
        .groupBy("station_id", "state", "spell")
        .agg(
            F.min(hour).alias("first_hour"),
            F.max(hour).alias("last_hour"),
            F.count("*").alias("duration_hours"),
            (count_if("is_followed") == F.count("*")).alias("recovered"),
        )
        .select(
            "station_id",
            "first_hour",
            "last_hour",
            "state",
            "duration_hours",
            "recovered",
        )
    )


def recovery_curve(episodes: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival by episode duration; unobserved ends are right-censored."""
    state_window = Window.partitionBy("state")
    at_risk_window = state_window.orderBy(desc("duration_hours"))
    step_survival = 1 - col("recovered") / col("at_risk")
    return (
        episodes.groupBy("state", "duration_hours")
        .agg(
            count_if("recovered").alias("recovered"),
            count_if(~col("recovered")).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(col("recovered") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            product(step_survival).over(state_window.orderBy("duration_hours")),
        )
        .select(
            "state", "duration_hours", "at_risk", "recovered", "censored", "survival"
        )
    )


def broken_docks(hours: DataFrame) -> DataFrame:
    """Summarize broken docks (neither occupied nor free) and full hours the full flag misses."""
    unaccounted = (
        col("nb_docks").cast("bigint") - col("nb_bikes") - col("nb_empty_docks")
    )
    is_hidden_full = (col("nb_empty_docks") == 0) & (col("nb_bikes") < col("nb_docks"))
    return (
        hours.filter("nb_docks > 0 AND nb_bikes >= 0 AND nb_empty_docks >= 0")
        .withColumn("broken", positive_part(unaccounted))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("observed_hours"),
            F.sum("broken").alias("broken_dock_hours"),
            F.max("broken").alias("max_broken"),
            max_by("broken", "join_hour").alias("last_broken"),
            (F.sum("broken") / F.sum("nb_docks")).alias("broken_share"),
            count_if(is_hidden_full).alias("hidden_full_hours"),
        )
    )


def estimate_lost_hires(hours: DataFrame, min_stock: int = 3) -> DataFrame:
    """Estimate hires lost in hours that began empty, using the slot's mean in-stock departures."""
    opening_bikes = col("previous_bikes")
    stockout_hours = col("starved")
    demand = col("demand")
    return (
        with_slot(flow_hours(hours))
        .groupBy(*SLOT_KEYS)
        .agg(
            count_if(opening_bikes == 0).alias("starved"),
            avg(when(opening_bikes >= min_stock, col("departures"))).alias("demand"),
        )
        .filter(stockout_hours > 0)
        .groupBy("station_id")
        .agg(
            F.sum(stockout_hours).alias("starved_hours"),
            sum_where(demand.isNotNull(), stockout_hours).alias("estimated_hours"),
            total(stockout_hours * demand).alias("lost_hires"),
        )
    )


def resize_effects(hours: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compare stress and turnover before and after each sustained change in station capacity.

    A capacity that lasts fewer than ``min_hours`` station-hours is treated as a glitch and
    dropped, so that the adjacent periods can be merged.
    """

    def aggregate_periods(df: DataFrame) -> DataFrame:
        is_resized = col("nb_docks") != lag("nb_docks").over(station_time_window())
        return (
            df.withColumn("resized", is_resized)
            .withColumn("period", count_if("resized").over(station_time_window()))
            .groupBy("station_id", "period", "nb_docks")
            .agg(
                F.min("join_hour").alias("join_hour"),
                *(F.sum(c).alias(c) for c in sum_columns),
            )
        )

    sum_columns = {
        "hours": lit(1),
        "stressed": col("state").isNotNull().cast("int"),
        "flow_hours": col("is_flow_hour").cast("int"),
        "turnover": col("turnover"),
    }
    measures = {
        "docks": col("nb_docks"),
        "hours": col("hours"),
        "stress_rate": col("stressed") / col("hours"),
        "turnover_rate": try_divide("turnover", "flow_hours"),
    }
    comparison_columns = []
    for name, value in measures.items():
        before = lag(value).over(station_time_window())
        comparison_columns += [
            before.alias(f"{name}_before"),
            value.alias(f"{name}_after"),
        ]
    stable_periods = aggregate_periods(
        with_flow(hours).withColumns(sum_columns)
    ).filter(col("hours") >= min_hours)
    return (
        aggregate_periods(stable_periods)
        .select("station_id", col("join_hour").alias("resized_at"), *comparison_columns)
        .filter("docks_before IS NOT NULL")
    )


def _state_counts() -> list[Column]:
    return [
        F.count("*").alias("observed_hours"),
        count_if(col("state") == EMPTY).alias("empty_hours"),
        count_if(col("state") == FULL).alias("full_hours"),
    ]
