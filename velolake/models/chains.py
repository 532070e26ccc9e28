"""Model each station's stock as a Markov chain over fill levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from velolake.plans.hourly import flow_hours

FILL_LEVELS = 4
_EMPTY, _FULL = FILL_LEVELS, FILL_LEVELS + 1
_STATES = range(FILL_LEVELS + 2)


def compute_stress_probabilities(
    hours: DataFrame, horizon_hours: int = 12
) -> DataFrame:
    """Return the probabilities of emptying or filling within the horizon, by station and level.

    Empty and full are absorbing states, as is any fill level with no observed outgoing transitions.
    """
    valid_df = hours.filter("nb_docks > 0 AND nb_bikes BETWEEN 0 AND nb_docks")
    transitions = (
        flow_hours(valid_df)
        .select(
            "station_id",
            _occupancy_state(col("previous_bikes"), col("previous_docks")).alias(
                "fill_level"
            ),
            _occupancy_state(col("nb_bikes"), col("nb_docks")).alias("next_state"),
        )
        .filter(col("fill_level") < FILL_LEVELS)
    )
    transition_probs = [
        avg((col("next_state") == state).cast("int")) for state in _STATES
    ]
    station_transitions = (
        transitions.groupBy("station_id", "fill_level")
        .agg(
            struct(
                count("*").alias("moves"), array(*transition_probs).alias("shares")
            ).alias("row")
        )
        .groupBy("station_id")
        .agg(map_from_entries(collect_list(struct("fill_level", "row"))).alias("rows"))
    )
    transition_matrix = array(
        *(
            coalesce(try_element_at("rows", lit(state))["shares"], _one_hot(state))
            for state in _STATES
        )
    )

    def compute_absorption_probs(absorbing_state: int) -> Column:
        def apply_transition(probs: Column, _: Column) -> Column:
            return transform(
                "matrix", lambda row: sum(row[j] * probs[j] for j in _STATES)
            )

        return aggregate(
            sequence(lit(1), lit(horizon_hours)),
            _one_hot(absorbing_state),
            apply_transition,
        )

    level = col("fill_level")
    return (
        station_transitions.withColumn("matrix", transition_matrix)
        .withColumns(
            {
                "to_empty": compute_absorption_probs(_EMPTY),
                "to_full": compute_absorption_probs(_FULL),
            }
        )
        .select(
            "station_id",
            "to_empty",
            "to_full",
            explode("rows").alias("fill_level", "row"),
        )
        .select(
            "station_id",
            "fill_level",
            "row.moves",
            col("to_empty")[level].alias("empty_chance"),
            col("to_full")[level].alias("full_chance"),
        )
    )


def _occupancy_state(bikes: Column, docks: Column) -> Column:
    level = floor(FILL_LEVELS * bikes.cast("bigint") / docks).cast("int")
    return when(bikes == 0, _EMPTY).when(bikes == docks, _FULL).otherwise(level)


def _one_hot(state: int) -> Column:
    return lit([float(other == state) for other in _STATES])
