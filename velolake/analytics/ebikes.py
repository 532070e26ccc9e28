"""Compare e-bikes with standard bikes, using only hours with non-null counts for both types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from velolake.functions.aggregates import sum_where
from velolake.functions.parsing import all_not_null
from velolake.functions.times import date_of
from velolake.functions.weather import ADVERSE, ADVERSE_CONDITIONS, FAIR, UNKNOWN
from velolake.plans.hourly import with_flow, with_weather
from velolake.session import materialize

DOCKED_COLUMNS = {
    "e_bikes_docked": "nb_e_bikes",
    "standard_bikes_docked": "nb_standard_bikes",
}
DEPARTURE_COLUMNS = ("e_bike_departures", "standard_departures")


def weather_mix(
    hours: DataFrame,
    dim_weather: DataFrame,
    adverse: Sequence[str] = ADVERSE_CONDITIONS,
) -> DataFrame:
    """Compute the e-bike share of docked bikes and of departures for each weather class."""
    has_docked_counts = all_not_null(*DOCKED_COLUMNS.values())
    has_departure_counts = all_not_null(*DEPARTURE_COLUMNS)
    hourly_df = (
        with_flow(hours)
        .groupBy("join_hour")
        .agg(
            *(
                sum_where(has_docked_counts, col(count_col)).alias(name)
                for name, count_col in DOCKED_COLUMNS.items()
            ),
            *(
                sum_where(has_departure_counts, col(name)).alias(name)
                for name in DEPARTURE_COLUMNS
            ),
        )
    )
    return (
        with_weather(hourly_df, dim_weather, adverse)
        .groupBy("weather_class")
        .agg(
            *(F.sum(name).alias(name) for name in (*DOCKED_COLUMNS, *DEPARTURE_COLUMNS))
        )
        .withColumn("e_bike_stock_share", _ebike_share(*map(col, DOCKED_COLUMNS)))
        .withColumn(
            "e_bike_departure_share", _ebike_share(*map(col, DEPARTURE_COLUMNS))
        )
    )


def share_trend(hours: DataFrame) -> DataFrame:
    """Compute the daily and trailing 7-day e-bike stock share, and count standard-only hours."""
    is_same_day = col("days_later") == 0
    same_day_totals = {
        name: sum_where(is_same_day, col(name)) for name in DOCKED_COLUMNS
    }
    is_standard_only = (col("nb_e_bikes") == 0) & (col("nb_standard_bikes") > 0)
    return (
        hours.filter(all_not_null(*DOCKED_COLUMNS.values()))
        .groupBy(date_of(col("join_hour")).alias("service_date"))
        .agg(
            *(
                F.sum(count_col).alias(name)
                for name, count_col in DOCKED_COLUMNS.items()
            ),
            count_if(is_standard_only).alias("standard_only_hours"),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("service_date", "days_later").alias("service_date"))
        .agg(
            *(
                docked_total.alias(name)
                for name, docked_total in same_day_totals.items()
            ),
            _ebike_share(*same_day_totals.values()).alias("e_bike_share"),
            _ebike_share(*map(F.sum, DOCKED_COLUMNS)).alias("e_bike_share_7d"),
            F.sum(when(is_same_day, col("standard_only_hours"))).alias(
                "standard_only_hours"
            ),
        )
        .filter(all_not_null("standard_only_hours"))
    )


def station_preference(hours: DataFrame) -> DataFrame:
    """Compare each station's e-bike departures with those expected if riders chose at random.

    Only hours that began with both types available are included. A ratio above 1 means riders
    favour e-bikes.
    """
    available_share = _ebike_share(
        col("previous_e_bikes").cast("bigint"), col("previous_standard_bikes")
    )
    total_departures = col("e_bike_departures") + col("standard_departures")
    return (
        with_flow(hours)
        .filter("previous_e_bikes > 0 AND previous_standard_bikes > 0")
        .filter(all_not_null(*DOCKED_COLUMNS.values()))
        .groupBy("station_id")
        .agg(
            count("*").alias("choice_hours"),
            *(F.sum(name).alias(name) for name in DEPARTURE_COLUMNS),
            F.sum(total_departures * available_share).alias(
                "expected_e_bike_departures"
            ),
        )
        .withColumn(
            "preference", try_divide("e_bike_departures", "expected_e_bike_departures")
        )
    )


def weather_resilience(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Compute the adverse-to-fair-weather departure ratio of e-bikes relative to standard bikes.

    A value above 1 means e-bikes retain more of their demand. Weather is correlated within a day,
    so the standard error uses a leave-one-date-out jackknife.
    """
    sum_specs = {
        "e_adverse": ("e_bike_departures", ADVERSE),
        "e_fair": ("e_bike_departures", FAIR),
        "standard_adverse": ("standard_departures", ADVERSE),
        "standard_fair": ("standard_departures", FAIR),
    }
    hourly_df = (
        with_flow(hours)
        .filter(all_not_null(*DEPARTURE_COLUMNS))
        .groupBy("join_hour")
        .agg(*(F.sum(name).alias(name) for name in DEPARTURE_COLUMNS))
    )
    daily_df = materialize(
        with_weather(hourly_df, dim_weather)
        .filter(col("weather_class") != UNKNOWN)
        .groupBy(date_of(col("join_hour")))
        .agg(
            *(
                sum_where(
                    col("weather_class") == weather_class, col(departure_col)
                ).alias(name)
                for name, (departure_col, weather_class) in sum_specs.items()
            )
        )
    )
    totals_row = daily_df.agg(*(F.sum(name).alias(name) for name in sum_specs)).first()
    overall_totals = {name: lit(totals_row[name]).cast("bigint") for name in sum_specs}
    leave_one_out_totals = {
        name: overall_totals[name] - col(name) for name in sum_specs
    }

    date_count = count("*")
    jackknife_std_error = sqrt((date_count - 1) * var_pop("left_out"))
    return daily_df.select(
        _resilience_ratio(**overall_totals).alias("overall"),
        _resilience_ratio(**leave_one_out_totals).alias("left_out"),
    ).agg(
        F.max("overall").alias("resilience"),
        date_count.alias("dates"),
        when(
            (date_count >= 2) & (count("left_out") == date_count), jackknife_std_error
        ).alias("standard_error"),
    )


def _resilience_ratio(
    e_adverse: Column, e_fair: Column, standard_adverse: Column, standard_fair: Column
) -> Column:
    ratio = try_divide(
        try_divide(e_adverse, e_fair), try_divide(standard_adverse, standard_fair)
    )
    return when(e_adverse > 0, ratio)


def _ebike_share(ebike_count: Column, standard_count: Column) -> Column:
    return try_divide(ebike_count, ebike_count + standard_count)
