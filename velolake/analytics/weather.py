"""Effects of weather on demand."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from velolake.functions.aggregates import total, sum_where
from velolake.functions.parsing import all_not_null
from velolake.functions.times import (
    RIDER_TIME_ZONE,
    commute_period,
    local_time,
    add_hours,
    seconds_between,
)
from velolake.functions.weather import (
    ADVERSE,
    ADVERSE_CONDITIONS,
    FAIR,
    null_if_implausible,
    weather_class,
)
from velolake.operators.asof import asof_join
from velolake.operators.latest import latest_per_key
from velolake.plans.gold import WEATHER_RECENCY
from velolake.plans.hourly import (
    SLOT_KEYS,
    flow_hours,
    with_flow,
    with_slot,
    with_weather,
)

WEATHER_ASOF_TOLERANCE = timedelta(hours=3)
LAGGED_MEASURES = {"temperature": "temperature_celsius", "wind": "wind_speed_m_s"}

# Excess demand with a standard deviation below this is constant up to floating-point error.
_EPSILON = 1e-12


def weather_at_observations(
    station_readings: DataFrame,
    weather_readings: DataFrame,
    tolerance: timedelta = WEATHER_ASOF_TOLERANCE,
) -> DataFrame:
    """As-of join each distinct station observation to the latest weather report at that time."""
    key_columns = ("station_id", "observation_time")
    observations = (
        station_readings.filter(all_not_null(*key_columns))
        .select(*key_columns)
        .distinct()
    )
    valid_weather = weather_readings.filter(
        all_not_null("observation_time", "weather_condition")
    )
    reports = latest_per_key(
        valid_weather, ["observation_time"], WEATHER_RECENCY[1:]
    ).select(
        col("observation_time").alias("weather_time"),
        "temperature_celsius",
        "wind_speed_m_s",
        "weather_condition",
    )
    age = seconds_between(col("weather_time"), col("observation_time"))
    joined = asof_join(
        observations, reports, "observation_time", "weather_time", tolerance
    )
    return joined.withColumn("age_seconds", age)


def network_demand(hours: DataFrame) -> DataFrame:
    """Aggregate network-wide ``flow_hours`` and ``departures`` by clock hour.

    Weather is the same for all stations, so most reports join it to this small aggregate.
    """
    return (
        flow_hours(hours)
        .groupBy("join_hour")
        .agg(count("*").alias("flow_hours"), F.sum("departures").alias("departures"))
    )


def demand_by_condition(
    hours: DataFrame,
    dim_weather: DataFrame,
    adverse: Sequence[str] = ADVERSE_CONDITIONS,
) -> DataFrame:
    """Compute mean utilization and departures by weather condition; null means no weather data."""
    hourly = (
        with_flow(hours)
        .groupBy("join_hour")
        .agg(
            count("*").alias("station_hours"),
            F.sum("utilization_pct").alias("utilization"),
            count("departures").alias("flow_hours"),
            total("departures").alias("departures"),
        )
    )
    return (
        with_weather(hourly, dim_weather, adverse)
        .groupBy("weather_condition", "weather_class")
        .agg(
            F.sum("station_hours").alias("station_hours"),
            (F.sum("utilization") / F.sum("station_hours")).alias(
                "avg_utilization_pct"
            ),
            *_demand_measures(),
        )
    )


def demand_by_bands(
    hours: DataFrame,
    dim_weather: DataFrame,
    band_width_celsius: int = 5,
    band_width_m_s: int = 2,
) -> DataFrame:
    """Bin departures by temperature and wind; missing or implausible values get a null band."""

    def to_band(measure: str, width: int) -> Column:
        return (floor(null_if_implausible(measure) / width) * width).cast("int")

    return (
        with_weather(network_demand(hours), dim_weather)
        .groupBy(
            to_band("temperature_celsius", band_width_celsius).alias(
                "temperature_band"
            ),
            to_band("wind_speed_m_s", band_width_m_s).alias("wind_band"),
        )
        .agg(count("*").alias("clock_hours"), *_demand_measures())
    )


def demand_by_period(
    hours: DataFrame, dim_weather: DataFrame, time_zone: str = RIDER_TIME_ZONE
) -> DataFrame:
    """Compute departures by local commute period and weather class, relative to fair weather."""
    rate = col("departures_per_flow_hour")
    rate_if_fair = when(col("weather_class") == FAIR, rate)
    fair_rate = F.max(rate_if_fair).over(Window.partitionBy("period"))
    return (
        with_weather(network_demand(hours), dim_weather)
        .withColumn("period", commute_period(local_time(col("join_hour"), time_zone)))
        .groupBy("period", "weather_class")
        .agg(*_demand_measures())
        .withColumn("ratio_to_fair", try_divide(rate, fair_rate))
    )


def station_sensitivity(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Compare each station's adverse-weather departures with its fair-weather mean per slot.

    Matching on the slot controls for time of day, so rain at night is not read as lost demand.
    """
    is_adverse = col("weather_class") == ADVERSE
    departures = col("departures")
    slot_stats = (
        with_weather(with_slot(flow_hours(hours)), dim_weather)
        .groupBy(*SLOT_KEYS)
        .agg(
            count_if(is_adverse).alias("adverse_hours"),
            sum_where(is_adverse, departures).alias("adverse_departures"),
            avg(when(col("weather_class") == FAIR, departures)).alias("fair_mean"),
        )
    )
    return (
        slot_stats.filter("adverse_hours > 0 AND fair_mean IS NOT NULL")
        .groupBy("station_id")
        .agg(
            F.sum("adverse_hours").alias("matched_hours"),
            F.sum("adverse_departures").alias("actual_departures"),
            F.sum(col("adverse_hours") * col("fair_mean")).alias("expected_departures"),
        )
        .withColumn(
            "demand_ratio", try_divide("actual_departures", "expected_departures")
        )
    )


def find_adverse_onsets(dim_weather: DataFrame, fair_hours: int = 3) -> DataFrame:
    """Find adverse-weather hours that directly follow ``fair_hours`` consecutive fair hours."""
    category = weather_class(col("weather_condition"))
    hour = col("join_hour")
    preceded_by_fair = (
        dim_weather.filter(category == FAIR)
        .withColumn("ahead", _explode_range(1, fair_hours))
        .groupBy(add_hours(hour, col("ahead")).alias("join_hour"))
        .count()
        .filter(col("count") == fair_hours)
    )
    return dim_weather.filter(category == ADVERSE).join(
        preceded_by_fair, "join_hour", "left_semi"
    )


def onset_response(
    hours: DataFrame,
    dim_weather: DataFrame,
    hours_before: int = 3,
    hours_after: int = 6,
) -> DataFrame:
    """Compute actual and baseline departures by hour offset from the onset of adverse weather."""
    baseline_window = Window.partitionBy("station_id", F.hour("join_hour"))
    hourly = (
        flow_hours(hours)
        .withColumn("usual", avg("departures").over(baseline_window))
        .groupBy("join_hour")
        .agg(
            count("*").alias("flow_hours"),
            F.sum("departures").alias("departures"),
            F.sum("usual").alias("usual_departures"),
        )
    )
    onset_offsets = (
        find_adverse_onsets(dim_weather)
        .select(
            "join_hour",
            _explode_range(-hours_before, hours_after).alias("offset_hours"),
        )
        .withColumn("join_hour", add_hours(col("join_hour"), col("offset_hours")))
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("flow_hours", "departures", "usual_departures")
    )
    return (
        onset_offsets.join(hourly, "join_hour")
        .groupBy("offset_hours")
        .agg(count("*").alias("onsets"), *sums)
    )


def lag_correlation(
    hours: DataFrame, dim_weather: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Compute the Pearson correlation of demand with lagged temperature and wind.

    Daily seasonality is removed from demand first. Every measure and lag gets a row; the
    correlation is null if there are fewer than three pairs or either series is constant.
    """
    demand = col("departures") / col("flow_hours")
    seasonal_mean = avg(demand).over(Window.partitionBy(F.hour("join_hour")))
    excess_demand = network_demand(hours).select(
        "join_hour", (demand - seasonal_mean).alias("excess")
    )
    lagged_weather = (
        dim_weather.withColumns(
            {name: null_if_implausible(c) for name, c in LAGGED_MEASURES.items()}
        )
        .unpivot("join_hour", list(LAGGED_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .withColumn("lag_hours", _explode_range(0, max_lag))
        .withColumn("join_hour", add_hours(col("join_hour"), col("lag_hours")))
    )
    measure_lag_grid = hours.sparkSession.range(max_lag + 1, numPartitions=1).select(
        explode(lit(list(LAGGED_MEASURES))).alias("measure"),
        col("id").cast("int").alias("lag_hours"),
    )

    pair_count = count("value")
    has_variance = (F.min("value") < F.max("value")) & (stddev_pop("excess") > _EPSILON)
    pearson = try_divide(
        covar_pop("excess", "value"), stddev_pop("excess") * stddev_pop("value")
    )
    return (
        excess_demand.join(lagged_weather, "join_hour")
        .unionByName(measure_lag_grid, allowMissingColumns=True)
        .groupBy("measure", "lag_hours")
        .agg(
            pair_count.alias("pairs"),
            when((pair_count >= 3) & has_variance, pearson).alias("correlation"),
        )
    )


def _demand_measures() -> list[Column]:
    return [
        F.sum("flow_hours").alias("flow_hours"),
        F.sum("departures").alias("departures"),
        try_divide(F.sum("departures"), F.sum("flow_hours")).alias(
            "departures_per_flow_hour"
        ),
    ]


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))
