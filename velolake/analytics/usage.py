"""Network usage metrics by station, day and hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bit_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from velolake.functions.aggregates import total, sum_where, trailing_days_window
from velolake.functions.masks import hour_mask, mask_to_hours
from velolake.functions.stock import EMPTY, FULL
from velolake.functions.times import (
    RIDER_TIME_ZONE,
    commute_period,
    date_of,
    day_type,
    hours_between,
    local_time,
    add_hours,
)
from velolake.plans.hourly import (
    SLOT_KEYS,
    flow_hours,
    station_time_window,
    with_flow,
    with_slot,
    with_weather,
)
from velolake.session import materialize

DASHBOARD_FILTERS = ("weather_class", "day_type", "hour_of_day")
OCCUPANCY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def hourly_flow(hours: DataFrame) -> DataFrame:
    """Return the stock change for each station-hour; null if the previous hour is missing."""
    return with_flow(hours).select(
        "station_id",
        "join_hour",
        col("nb_bikes").alias("total_bikes"),
        "net_change",
        "departures",
        "arrivals",
        "turnover",
        "e_bike_departures",
        "standard_departures",
    )


def daily_summary(hours: DataFrame) -> DataFrame:
    """Aggregate by station and UTC day, with rolling 7-day turnover and turnover 7 days earlier."""
    week_window = trailing_days_window("service_date", 7, "station_id")
    return (
        with_flow(hours)
        .groupBy("station_id", date_of(col("join_hour")).alias("service_date"))
        .agg(
            count("*").alias("observed_hours"),
            min_by("nb_bikes", "join_hour").alias("opening_bikes"),
            max_by("nb_bikes", "join_hour").alias("closing_bikes"),
            F.min("nb_bikes").alias("min_bikes"),
            F.max("nb_bikes").alias("max_bikes"),
            total("turnover").alias("turnover"),
        )
        .select(
            "*",
            F.sum("turnover").over(week_window).alias("turnover_7d"),
            F.sum("turnover")
            .over(week_window.rangeBetween(-7, -7))
            .alias("turnover_week_before"),
        )
    )


def network_stock(hours: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Count docked bikes network-wide per hour and estimate bikes in use from the daily peak.

    A non-reporting station's counts are forward-filled for up to ``max_fill_hours``. Stations are
    pre-aggregated by hour and gap length, so the fill runs on aggregates, not on station rows.
    """
    hour, age = col("join_hour"), col("age")
    gap_hours = hours_between(hour, lead(hour).over(station_time_window())) - 1
    hourly = materialize(
        hours.withColumn("carried_for", least(gap_hours, lit(max_fill_hours)))
        .groupBy("join_hour", "carried_for")
        .agg(
            count("*").alias("stations"),
            F.sum("nb_bikes").alias("bikes"),
            F.sum("nb_docks").alias("docks"),
        )
        .withColumn("age", explode(sequence(lit(0), "carried_for")))
        .groupBy(add_hours(hour, age).alias("join_hour"))
        .agg(
            sum_where(age == 0, col("stations")).alias("reporting_stations"),
            sum_where(age > 0, col("stations")).alias("carried_stations"),
            F.sum("bikes").alias("docked_bikes"),
            F.sum("docks").alias("docks"),
        )
    )
    last_reported = hourly.filter("reporting_stations > 0").agg(F.max(hour)).scalar()
    in_use = F.max("docked_bikes").over(Window.partitionBy(date_of(hour))) - col(
        "docked_bikes"
    )
    return hourly.filter(hour <= last_reported).withColumn("bikes_in_use", in_use)


def dashboard_measures(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Compute the dashboard measures for every filter combination; a null filter means "all".

    All filters depend only on the hour, so rows are pre-aggregated by hour before the cube.
    """
    counts = {
        "station_hours": count("*"),
        "empty_hours": count_if(col("state") == EMPTY),
        "full_hours": count_if(col("state") == FULL),
    }
    sums = {**counts, "bikes": F.sum("nb_bikes"), "docks": F.sum("nb_docks")}
    hourly = hours.groupBy("join_hour").agg(
        *(value.alias(name) for name, value in sums.items())
    )
    return (
        _with_dashboard_filters(hourly, dim_weather)
        .cube(*DASHBOARD_FILTERS)
        .agg(*(F.sum(name).alias(name) for name in sums))
        .unionByName(
            _count_stations_per_filter(hours, dim_weather), allowMissingColumns=True
        )
        .groupBy(*DASHBOARD_FILTERS)
        .agg(
            *(F.sum(name).alias(name) for name in ("stations", *counts)),
            try_divide(F.sum("bikes"), F.sum("docks")).alias("occupancy"),
        )
    )


def _with_dashboard_filters(df: DataFrame, dim_weather: DataFrame) -> DataFrame:
    hour = col("join_hour")
    calendar_columns = {"day_type": day_type(hour), "hour_of_day": F.hour(hour)}
    return with_weather(df, dim_weather).withColumns(calendar_columns)


def _count_stations_per_filter(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact distinct stations per filter combination.

    Hours of day are packed into a bitmask, so each station has 12 rows in the cube instead of 300.
    """
    station = "station_id"
    weather = "weather_class"
    day = "day_type"
    grouping_sets = [
        [station, weather, day],
        [station, weather],
        [station, day],
        [station],
    ]
    return (
        _with_dashboard_filters(hours, dim_weather)
        .groupBy(station, weather, day)
        .agg(hour_mask(col("join_hour")).alias("seen"))
        .groupingSets(grouping_sets, station, weather, day)
        .agg(bit_or("seen").alias("seen"))
        .groupBy(weather, day, "seen")
        .agg(count("*").alias("stations"))
        .withColumn("hour_of_day", explode(array_append(mask_to_hours("seen"), None)))
        .drop("seen")
    )


def approx_occupancy_quantiles(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 occupancy by weather and hour of day, within 0.1% rank error."""
    occupancy = col("nb_bikes") / col("nb_docks")
    quantiles = percentile_approx(occupancy, list(OCCUPANCY_QUANTILES.values()), 1_000)
    return (
        with_weather(hours.filter("nb_docks > 0"), dim_weather)
        .groupBy("weather_class", F.hour("join_hour").alias("hour_of_day"))
        .agg(count("*").alias("station_hours"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(OCCUPANCY_QUANTILES)}
        )
        .drop("quantiles")
    )


def commute_roles(
    hours: DataFrame, time_zone: str = RIDER_TIME_ZONE, threshold: float = 0.5
) -> DataFrame:
    """Classify stations as commute origins or destinations by their peak-hour net flow.

    Origins lose bikes in the morning peak and gain them in the evening; destinations do the
    reverse. Both mean changes must reach ``threshold`` bikes per hour.
    """
    period = col("period")
    net_change = col("net_change")
    morning_change = col("morning_change")
    evening_change = col("evening_change")
    role = (
        when(morning_change.isNull() | evening_change.isNull(), "unknown")
        .when((morning_change <= -threshold) & (evening_change >= threshold), "origin")
        .when(
            (morning_change >= threshold) & (evening_change <= -threshold),
            "destination",
        )
        .otherwise("mixed")
    )
    return (
        with_flow(hours)
        .withColumn("local_hour", local_time(col("join_hour"), time_zone))
        .withColumn("period", commute_period(col("local_hour")))
        .groupBy("station_id")
        .agg(
            avg(when(period == "am_peak", net_change)).alias("morning_change"),
            avg(when(period == "pm_peak", net_change)).alias("evening_change"),
        )
        .withColumn("commute_role", role)
    )


def find_turnover_outliers(
    hours: DataFrame, min_score: float = 6, min_hours: int = 5
) -> DataFrame:
    """Find flow hours at least ``min_score`` median absolute deviations (MAD) from the slot median.

    A slot gains at most one value per day, so exact medians are cheap. The MAD has a lower bound
    of one bike, so that a low-traffic slot does not flag every hire.
    """
    slot_window = Window.partitionBy(*SLOT_KEYS)
    deviation = col("turnover") - col("usual_turnover")
    return (
        with_slot(flow_hours(hours))
        .select(
            *SLOT_KEYS,
            "join_hour",
            "turnover",
            count("*").over(slot_window).alias("slot_hours"),
            median("turnover").over(slot_window).alias("usual_turnover"),
        )
        .filter(col("slot_hours") >= min_hours)
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(slot_window), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .filter(F.abs("score") >= min_score)
        .select(
            "station_id", "join_hour", "turnover", "usual_turnover", "spread", "score"
        )
    )
