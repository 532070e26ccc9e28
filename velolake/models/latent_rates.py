"""Estimate latent hire and return rates from hourly stock levels.

Net change understates both rates: hires and returns cancel out, and demand at an empty or full
station is censored. Stock is modelled as a birth-death queue bounded by those limits. The mean of
the hourly changes then identifies the difference of the two rates, and the variance their sum.

Low-volume slots use exact transition probabilities evaluated on a grid of rates. Busier slots
have approximately normal changes, so their rates are estimated in closed form with no upper bound.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    log,
    nullifzero,
    sort_array,
    sqrt,
    when,
)

from velolake.functions.stock import is_rebalancing_jump
from velolake.functions.weather import ADVERSE
from velolake.models.habits import (
    BASELINE_KEYS,
    estimate_adverse_ratio,
    adverse_ratio_aggregates,
    with_local_slot,
)
from velolake.plans.hourly import flow_hours, with_weather
from velolake.session import materialize

# Candidate rates, in riders per hour. Every pair is evaluated for every low-volume slot.
RATE_GRID = np.geomspace(0.02, 80.0, 26)
# Number of stock states, counted from the nearer limit. From half this depth, the limit is ignored.
GRID_DEPTH = 64
# Probability of a transition not caused by riders, such as a rebalancing truck or a faulty counter.
OUTLIER_SHARE = 0.01
# Prior standard deviations (natural log scale) of a slot's mean rate and hire-to-return ratio.
LEVEL_SPREAD, BALANCE_SPREAD = 0.8, 1.2

_ESTIMATE_COLUMNS = ("hire_rate", "return_rate", "hire_rate_error", "return_rate_error")
# Lower bound for log weights. Smaller values are negligible and slow to exponentiate.
_NEGLIGIBLE_LOG_PROBABILITY = -60
# Weight of a busy slot's variance prior (from neighbouring hours), in equivalent observed hours.
_PRIOR_HOURS = 2 / LEVEL_SPREAD**2


def estimate_hire_and_return_rates(
    hours: DataFrame, dim_weather: DataFrame
) -> DataFrame:
    """Estimate hourly hire and return demand per station, day type and local hour.

    The rates are posterior means for fair weather, and the errors are their standard deviations.
    ``adverse_factor`` scales both to adverse weather. Mean observed departures and arrivals are
    included for comparison.
    """
    valid_hours = hours.where("nb_docks > 0 AND nb_bikes BETWEEN 0 AND nb_docks")
    is_jump = is_rebalancing_jump(col("net_change"), col("nb_docks"))
    # A slot has at most one transition per day, so the collected list stays small.
    slot_stats = materialize(
        with_weather(with_local_slot(flow_hours(valid_hours)), dim_weather)
        .withColumns(
            {"move": _transition_index(), "ridden": when(~is_jump, col("net_change"))}
        )
        .groupBy(*BASELINE_KEYS)
        .agg(
            count("*").alias("flow_hours"),
            avg("departures").alias("observed_departures"),
            avg("arrivals").alias("observed_arrivals"),
            sort_array(collect_list("move")).alias("moves"),
            *adverse_ratio_aggregates(col("ridden")),
            *_uncensored_moments(),
        )
    )
    adverse_factor = estimate_adverse_ratio(slot_stats)
    log_probs = np.concatenate(
        [
            _log_transition_probabilities(1.0),
            _log_transition_probabilities(adverse_factor),
        ]
    )

    # Centre each slot's prior on the mean variance of the neighbouring hours.
    neighbour_window = (
        Window.partitionBy(*BASELINE_KEYS[:2]).orderBy("local_hour").rangeBetween(-2, 2)
    )
    prior_variance = coalesce(avg("variance").over(neighbour_window), lit(2.0))
    slots = _with_closed_form(
        slot_stats.withColumn("scatter", prior_variance), adverse_factor
    ).select(
        *BASELINE_KEYS,
        "flow_hours",
        "observed_departures",
        "observed_arrivals",
        "moves",
        "scatter",
        *(f"busy_{name}" for name in _ESTIMATE_COLUMNS),
    )

    def estimate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            log_likelihood = np.stack(
                [log_probs[transitions].sum(axis=0) for transitions in batch["moves"]]
            )
            estimates = _posterior_estimates(
                log_likelihood, batch["scatter"].to_numpy() / 2 + 2 * RATE_GRID[0]
            )
            yield batch.drop(columns=["moves", "scatter"]).assign(**estimates)

    passthrough_ddl = slots.drop("moves", "scatter").schema.toDDL()
    schema = ", ".join(
        [passthrough_ddl, *(f"{name} double" for name in _ESTIMATE_COLUMNS)]
    )
    return slots.mapInPandas(estimate_partition, schema).select(
        "station_id",
        when(col("local_weekend"), "weekend").otherwise("weekday").alias("day_type"),
        "local_hour",
        "flow_hours",
        *(coalesce(f"busy_{name}", name).alias(name) for name in _ESTIMATE_COLUMNS),
        lit(adverse_factor).alias("adverse_factor"),
        "observed_departures",
        "observed_arrivals",
    )


def _uncensored_moments() -> Iterator[Column]:
    """Yield aggregates for a slot's capacity and, by weather, power sums of uncensored changes."""
    is_uncensored = (least("previous_bikes", "nb_bikes") > 0) & (
        greatest("previous_bikes", "nb_bikes") < col("nb_docks")
    )
    is_adverse = col("weather_class") == ADVERSE
    yield avg("nb_docks").alias("docks")
    for prefix, condition in (("adverse", is_adverse), ("other", ~is_adverse)):
        change = when(is_uncensored & condition, col("ridden"))
        for power in range(3):
            yield coalesce(F.sum(change**power), lit(0.0)).alias(
                f"{prefix}_power_{power}"
            )


def _with_closed_form(slots: DataFrame, adverse_factor: float) -> DataFrame:
    """Add ``busy_``-prefixed ``_ESTIMATE_COLUMNS`` for slots whose changes exceed the grid depth."""

    def power_sum(power: int, adverse_weight: float = 1.0) -> Column:
        return col(f"other_power_{power}") + adverse_weight * col(
            f"adverse_power_{power}"
        )

    fair_hours = nullifzero(power_sum(0, adverse_factor))
    degrees_of_freedom = power_sum(0) - 1 + _PRIOR_HOURS
    drift = col("drift")
    variance = col("spread")
    total_rate = col("riders")
    sum_of_squares = greatest(
        power_sum(2, 1 / adverse_factor) - drift * power_sum(1), lit(0.0)
    )
    # For bounded stock, the variance is at most that of independent hourly draws. The closer it
    # gets to this maximum, the more demand is censored and the less certain the estimate is.
    max_variance = col("docks") ** 2 / 6
    headroom = greatest(1 - variance / max_variance, lit(0.05))
    std_error = (
        sqrt(
            2 * (variance / headroom) ** 2 / degrees_of_freedom
            + total_rate / fair_hours
        )
        / 2
    )
    estimates = (
        (total_rate - drift) / 2,
        (total_rate + drift) / 2,
        std_error,
        std_error,
    )
    is_busy = F.abs(drift) + 3 * sqrt(variance) > GRID_DEPTH / 2
    return (
        slots.withColumn("drift", power_sum(1) / fair_hours)
        .withColumn(
            "spread",
            (sum_of_squares + _PRIOR_HOURS * col("scatter")) / degrees_of_freedom,
        )
        .withColumn(
            "riders", greatest(-max_variance * log(headroom), variance, F.abs(drift))
        )
        .withColumns(
            {
                f"busy_{name}": when(is_busy, F.round(value, 4))
                for name, value in zip(_ESTIMATE_COLUMNS, estimates, strict=True)
            }
        )
    )


def _transition_index() -> Column:
    """Return a flow hour's transition table index, by weather, nearer limit, start and end state."""
    bikes = col("previous_bikes").cast("bigint")
    unfilled_docks = col("previous_docks") - bikes
    free_docks = greatest(
        least("previous_empty_docks", unfilled_docks), col("net_change"), lit(0)
    )
    is_nearer_full = free_docks < bikes
    start_state = least(bikes, free_docks, lit(GRID_DEPTH // 2 - 1))
    state_change = when(is_nearer_full, -col("net_change")).otherwise(col("net_change"))
    end_state = greatest(least(start_state + state_change, lit(GRID_DEPTH - 1)), lit(0))
    table_index = 2 * (col("weather_class") == ADVERSE).cast(
        "int"
    ) + is_nearer_full.cast("int")
    return (
        (table_index * (GRID_DEPTH // 2) + start_state) * GRID_DEPTH + end_state
    ).cast("int")


def _log_transition_probabilities(
    rate_factor: float, num_squarings: int = 14
) -> np.ndarray:
    """Compute log probabilities of hourly transitions (rows) per hire/return rate pair (columns)."""
    step_down = np.eye(GRID_DEPTH, k=-1)
    step_up = np.eye(GRID_DEPTH, k=1)
    rates = (
        RATE_GRID[:, None, None, None] * step_down
        + RATE_GRID[None, :, None, None] * step_up
    )
    generator = rates - rates.sum(axis=-1)[..., None] * np.eye(GRID_DEPTH)
    num_squarings += max(0, int(np.ceil(np.log2(rate_factor))))
    probs = np.eye(GRID_DEPTH) + generator * rate_factor / 2**num_squarings
    for _ in range(num_squarings):
        probs = probs @ probs
    robust_probs = (1 - OUTLIER_SHARE) * probs[
        :, :, : GRID_DEPTH // 2
    ] + OUTLIER_SHARE / GRID_DEPTH
    near_empty = np.log(robust_probs).transpose(2, 3, 0, 1)
    # The upper limit mirrors the lower limit, with hire and return rates swapped.
    both_limits = np.stack([near_empty, near_empty.swapaxes(2, 3)])
    return both_limits.reshape(-1, len(RATE_GRID) ** 2).astype(np.float32)


def _posterior_estimates(
    log_weights: np.ndarray, prior_rate: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute ``_ESTIMATE_COLUMNS`` per slot (row) from the log-likelihood of each rate pair."""
    hires, returns = (
        axis.ravel() for axis in np.meshgrid(RATE_GRID, RATE_GRID, indexing="ij")
    )
    level = np.log((hires + returns) / 2) / LEVEL_SPREAD
    balance = np.log(hires / returns) / BALANCE_SPREAD
    # Apply the normal prior, omitting terms that are constant across a slot's candidates.
    log_weights -= np.float32((level**2 + balance**2) / 2)
    log_weights += np.outer(
        np.float32(np.log(prior_rate) / LEVEL_SPREAD), np.float32(level)
    )
    log_weights -= log_weights.max(axis=1, keepdims=True)
    weights = np.exp(np.maximum(log_weights, _NEGLIGIBLE_LOG_PROBABILITY))
    sums = weights @ np.c_[hires, returns, hires**2, returns**2, np.ones(len(hires))]

    means = sums[:, :2] / sums[:, 4:]
    second_moments = sums[:, 2:4] / sums[:, 4:]
    std_devs = np.sqrt(np.maximum(second_moments - means**2, 0))
    return dict(zip(_ESTIMATE_COLUMNS, np.c_[means, std_devs].round(4).T, strict=True))
