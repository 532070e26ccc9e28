"""Impute missing values in silver station rows from the station history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from velolake.functions.geo import is_valid_position
from velolake.functions.parsing import all_not_null
from velolake.functions.times import date_of
from velolake.operators.joins import broadcast_if_small, lookup_join
from velolake.operators.sequences import with_running_max
from velolake.plans.gold import STATION_RECENCY
from velolake.session import materialize

_IDENTITY_COLUMNS = ("station_name", "latitude", "longitude")
_OBSERVATION_KEYS = ("station_id", "observation_time")
_BIKE_COUNT_COLUMNS = ("nb_bikes", "nb_standard_bikes", "nb_e_bikes")

# Maps each forward-fill repair to the columns it fills.
_FORWARD_FILL_COLUMNS = {
    "name": ["station_name"],
    "position": ["latitude", "longitude"],
    "docks": ["nb_docks"],
}


def mend_readings(readings: DataFrame) -> DataFrame:
    """Return all rows, imputed where possible, with a comma-separated ``repairs`` column.

    A missing ID is filled if exactly one ID matches the name and position. A missing name, position
    or capacity is forward-filled from the station's last valid value. A single missing bike count
    is derived from the other two. Only original values are used, and valid rows skip the joins.
    """
    checks = _validity_checks()
    is_valid = (
        all_not_null("station_id")
        & checks["name"]
        & checks["position"]
        & checks["docks"]
    )
    invalid_readings = materialize(
        _fill_missing_ids(readings.filter(~is_valid), readings)
    )
    combined = readings.filter(is_valid).unionByName(
        _forward_fill_attributes(invalid_readings, readings), allowMissingColumns=True
    )
    repair_labels = (
        when(col(f"mended_{name}"), name)
        for name in ("id", *_FORWARD_FILL_COLUMNS, "count")
    )
    return _repair_counts(combined).select(
        *readings.columns, concat_ws(",", *repair_labels).alias("repairs")
    )


def _validity_checks() -> dict[str, Column]:
    return {
        "name": all_not_null("station_name"),
        "position": is_valid_position(col("latitude"), col("longitude")),
        "docks": all_not_null("nb_docks"),
    }


def _fill_missing_ids(invalid_readings: DataFrame, readings: DataFrame) -> DataFrame:
    id_lookup = (
        readings.filter(all_not_null("station_id", *_IDENTITY_COLUMNS))
        .select("station_id", *_IDENTITY_COLUMNS)
        .distinct()
        .groupBy(*_IDENTITY_COLUMNS)
        .agg(when(F.count("*") == 1, F.min("station_id")).alias("owner"))
    )
    updates = {
        "mended_id": isnull("station_id") & all_not_null("owner"),
        "station_id": coalesce("station_id", "owner"),
    }
    return (
        lookup_join(invalid_readings, id_lookup, _IDENTITY_COLUMNS, "left")
        .withColumns(updates)
        .drop("owner")
    )


def _build_attribute_history(readings: DataFrame) -> DataFrame:
    """Few rows that give the same last good name, position and capacity at every time.

    These seldom change. On a day when a station shows at most one good value of each, only the
    first stamp of each combination matters, and ties cannot. The other days keep all their rows.
    """
    station_day_keys = ["station_id", "day"]
    attributes = [
        column for columns in _FORWARD_FILL_COLUMNS.values() for column in columns
    ]
    observations = readings.filter(all_not_null(*_OBSERVATION_KEYS)).select(
        "station_id", *STATION_RECENCY
    )
    dated_observations = observations.withColumn(
        "day", date_of(col("observation_time"))
    )
    first_seen = materialize(
        dated_observations.groupBy(*station_day_keys, *attributes).agg(
            F.min("observation_time").alias("observation_time")
        )
    )
    valid_values = (
        when(is_valid, struct(*_FORWARD_FILL_COLUMNS[name]))
        for name, is_valid in _validity_checks().items()
    )
    has_changes = greatest(
        *(F.min(value) != F.max(value) for value in valid_values)
    ).alias("is_mixed")
    station_days = first_seen.groupBy(station_day_keys).agg(has_changes)
    changed_days = broadcast_if_small(
        materialize(station_days.filter("is_mixed").select(station_day_keys))
    )
    stable_day_rows = first_seen.join(changed_days, station_day_keys, "left_anti")
    changed_day_rows = dated_observations.join(
        changed_days, station_day_keys, "left_semi"
    )
    return changed_day_rows.unionByName(stable_day_rows, allowMissingColumns=True)


def _forward_fill_attributes(
    invalid_readings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Forward-fill attributes, deduplicating timestamps first and sorting per station and day."""
    checks = _validity_checks()
    recency_struct = struct(*STATION_RECENCY)
    lookup_keys = invalid_readings.select(
        *_OBSERVATION_KEYS, lit(True).alias("is_asked")
    )
    timeline = (
        _build_attribute_history(readings)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .filter(all_not_null(*_OBSERVATION_KEYS))
        .groupBy(*_OBSERVATION_KEYS)
        .agg(
            bool_or("is_asked").alias("is_asked"),
            *(
                F.max(when(checks[name], recency_struct)).alias(name)
                for name in _FORWARD_FILL_COLUMNS
            ),
        )
        .withColumns(
            {
                name: when(
                    all_not_null(name),
                    struct(
                        "observation_time", *(f"{name}.{column}" for column in columns)
                    ),
                )
                for name, columns in _FORWARD_FILL_COLUMNS.items()
            }
        )
    )
    timeline = materialize(timeline)
    day = date_of(col("observation_time"))
    last_valid = with_running_max(
        timeline, ["station_id"], day, "observation_time", [*_FORWARD_FILL_COLUMNS]
    )

    updates = {}
    for name, columns in _FORWARD_FILL_COLUMNS.items():
        updates[f"mended_{name}"] = should_fill = ~checks[name] & all_not_null(name)
        for column in columns:
            updates[column] = when(should_fill, col(name)[column]).otherwise(
                col(column)
            )
    joined = lookup_join(
        invalid_readings, last_valid.filter("is_asked"), _OBSERVATION_KEYS, "left"
    )
    return joined.withColumns(updates).drop("is_asked", *_FORWARD_FILL_COLUMNS)


def _repair_counts(readings: DataFrame) -> DataFrame:
    total, standard, electric = (
        col(name).cast("bigint") for name in _BIKE_COUNT_COLUMNS
    )
    imputed_counts = [
        coalesce(total, standard + electric),
        coalesce(standard, total - electric),
        coalesce(electric, total - standard),
    ]
    in_range = [count.between(0, 2**31 - 1) for count in imputed_counts]
    should_fill = (
        ~all_not_null(*_BIKE_COUNT_COLUMNS) & in_range[0] & in_range[1] & in_range[2]
    )
    updates = {
        name: when(should_fill, count.try_cast("int")).otherwise(col(name))
        for name, count in zip(_BIKE_COUNT_COLUMNS, imputed_counts, strict=True)
    }
    return readings.withColumns({"mended_count": should_fill, **updates})
