"""Data quality rules that split silver rows into clean and quarantine tables."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, least, lit, when

from velolake.functions.geo import is_valid_position
from velolake.functions.parsing import all_not_null
from velolake.functions.times import add_hours
from velolake.functions.weather import KNOWN_CONDITIONS, PLAUSIBLE_RANGES, is_plausible
from velolake.operators.joins import broadcast_if_small
from velolake.operators.sequences import exact_medians
from velolake.plans.gold import with_join_hour
from velolake.plans.silver import COUNTER_PROPERTIES
from velolake.session import materialize, run_concurrently
from velolake.sources import files

MAX_OBSERVATION_AGE_DAYS = 30
MAX_DEVIATION_DEGREES = 10


class ValidationResult(NamedTuple):
    """The clean and quarantine tables, read back after writing."""

    clean: DataFrame
    quarantine: DataFrame


def station_rules() -> dict[str, Column]:
    """Return the failure condition of each silver station rule, in reporting order."""
    observed_at = col("observation_time")
    processed_at = col("processed_at")
    bikes = col("nb_bikes").cast("bigint")
    standard_bikes = col("nb_standard_bikes").cast("bigint")
    return {
        "no_station": coalesce("station_id", lit("")) == "",
        "no_time": observed_at.isNull(),
        "future_time": observed_at > processed_at,
        "ancient_time": observed_at
        < add_hours(processed_at, -24 * MAX_OBSERVATION_AGE_DAYS),
        "bad_position": ~is_valid_position(col("latitude"), col("longitude")),
        "missing_count": ~all_not_null(*COUNTER_PROPERTIES),
        "negative_count": least(*COUNTER_PROPERTIES) < 0,
        "over_capacity": bikes + col("nb_empty_docks") > col("nb_docks"),
        "type_mismatch": standard_bikes + col("nb_e_bikes") != bikes,
    }


def weather_rules(hourly_median: Column) -> dict[str, Column]:
    """Return the failure condition of each silver weather rule, in reporting order."""
    return {
        "no_time": col("observation_time").isNull(),
        "missing_value": ~all_not_null(*PLAUSIBLE_RANGES, "weather_condition"),
        "bad_temperature": ~is_plausible("temperature_celsius"),
        "bad_humidity": ~is_plausible("humidity_percent"),
        "bad_wind": ~is_plausible("wind_speed_m_s"),
        "odd_condition": ~col("weather_condition").isin(*KNOWN_CONDITIONS),
        "stray_temperature": F.abs(col("temperature_celsius") - hourly_median)
        > MAX_DEVIATION_DEGREES,
    }


def validate_stations(readings: DataFrame, output_dir: str) -> ValidationResult:
    """Validate station rows and write ``clean`` and ``quarantine`` tables under ``output_dir``."""
    return _write_clean_and_quarantine(
        readings,
        readings.withColumn("reasons", _failed_rule_names(station_rules())),
        output_dir,
    )


def validate_weather(readings: DataFrame, output_dir: str) -> ValidationResult:
    """Validate weather rows and write ``clean`` and ``quarantine`` tables under ``output_dir``."""
    timestamped = with_join_hour(readings.filter(all_not_null("observation_time")))
    medians = materialize(
        exact_medians(timestamped, ["join_hour"], "temperature_celsius")
    )
    validated = (
        with_join_hour(readings)
        .join(broadcast_if_small(medians), "join_hour", "left")
        .select(
            *readings.columns,
            _failed_rule_names(weather_rules(col("median"))).alias("reasons"),
        )
    )
    return _write_clean_and_quarantine(readings, validated, output_dir)


def _failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of failed rules. A rule that evaluates to null passes."""
    return concat_ws(",", *(when(failed, name) for name, failed in rules.items()))


def _write_clean_and_quarantine(
    readings: DataFrame, validated: DataFrame, output_dir: str
) -> ValidationResult:
    spark = readings.sparkSession
    is_valid = col("reasons") == ""
    outputs = {
        "clean": validated.filter(is_valid).drop("reasons"),
        "quarantine": validated.filter(~is_valid),
    }
    written = run_concurrently(
        spark,
        {
            name: partial(files.replace_parquet, df, f"{output_dir}/{name}")
            for name, df in outputs.items()
        },
    )
    tables = {"input": readings, **written}
    counts = run_concurrently(spark, {name: df.count for name, df in tables.items()})
    if counts["clean"] + counts["quarantine"] != counts["input"]:
        raise RuntimeError(
            f"Clean and quarantined rows do not add up to the input: {counts}"
        )
    return ValidationResult(**written)
