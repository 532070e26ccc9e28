"""Build an hourly weather series that is robust to outliers.

The weather dimension uses each hour's latest reading as is. This series has the same columns,
so it is a drop-in replacement in any report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    initcap,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from velolake.functions.parsing import all_not_null
from velolake.functions.times import add_hours
from velolake.functions.weather import KNOWN_CONDITIONS, null_if_implausible
from velolake.operators.latest import latest_per_key
from velolake.operators.sequences import exact_medians
from velolake.plans.gold import with_join_hour

ZERO_CELSIUS_IN_KELVIN = 273.15
# Air temperature is never this high in Celsius or this low in kelvin, so the unit can be inferred.
MIN_KELVIN = 200

_MEASURES = ("temperature_celsius", "wind_speed_m_s")


def repair_weather_readings(readings: DataFrame) -> DataFrame:
    """Convert kelvin to Celsius, normalize conditions, and drop incomplete or implausible rows."""
    temperature = col("temperature_celsius")
    in_celsius = when(temperature >= MIN_KELVIN, temperature - ZERO_CELSIUS_IN_KELVIN)
    return (
        readings.withColumn("temperature_celsius", in_celsius.otherwise(temperature))
        .withColumn("weather_condition", initcap(trim("weather_condition")))
        .withColumns({name: null_if_implausible(name) for name in _MEASURES})
        .filter(all_not_null("observation_time", *_MEASURES))
        .filter(col("weather_condition").isin(*KNOWN_CONDITIONS))
    )


def build_consensus_weather(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute each hour's median measures and most frequent condition, filling short gaps.

    For gaps of up to ``max_gap_hours``, measures are linearly interpolated and the condition is
    forward-filled. The ``readings`` column counts each hour's source rows and is 0 if interpolated.
    """
    repaired = with_join_hour(repair_weather_readings(readings))
    unpivoted = repaired.unpivot("join_hour", list(_MEASURES), "measure", "value")
    medians = (
        exact_medians(unpivoted, ["join_hour", "measure"], "value")
        .groupBy("join_hour")
        .pivot("measure", list(_MEASURES))
        .max("median")
    )
    condition_counts = repaired.groupBy("join_hour", "weather_condition").count()
    modes = latest_per_key(
        condition_counts, ["join_hour"], ["count", "weather_condition"]
    )
    reading_counts = condition_counts.groupBy("join_hour").agg(
        F.sum("count").alias("readings")
    )
    return _interpolate_gaps(
        medians.join(modes, "join_hour").join(reading_counts, "join_hour"),
        max_gap_hours,
    )


def _interpolate_gaps(hourly_weather: DataFrame, max_gap_hours: int) -> DataFrame:
    """Explode observations to nearby hours, then interpolate between the nearest on each side."""
    offset = col("offset")
    candidate = struct(
        F.abs(offset).alias("away"), *_MEASURES, "weather_condition", "readings"
    )
    before, after = col("before"), col("after")
    span = before["away"] + after["away"]

    def interpolate(name: str) -> Column:
        delta = try_divide((after[name] - before[name]) * before["away"], span)
        return (before[name] + coalesce(delta, lit(0.0))).alias(name)

    return (
        hourly_weather.withColumn(
            "offset", explode(lit(list(range(-max_gap_hours, max_gap_hours + 1))))
        )
        .groupBy(add_hours(col("join_hour"), offset).alias("join_hour"))
        .agg(
            F.min(when(offset >= 0, candidate)).alias("before"),
            F.min(when(offset <= 0, candidate)).alias("after"),
        )
        .filter(span <= max_gap_hours + 1)
        .select(
            "join_hour",
            interpolate("temperature_celsius"),
            "before.weather_condition",
            interpolate("wind_speed_m_s"),
            when(span == 0, before["readings"]).otherwise(0).alias("readings"),
        )
    )
