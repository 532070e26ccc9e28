"""Regressions that separate the effects of temperature, wind and adverse weather."""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, covar_pop, inline, struct

from velolake.functions.times import MICROS_PER_HOUR, epoch_micros, floor_div
from velolake.functions.weather import ADVERSE_CONDITIONS, is_plausible
from velolake.operators.joins import lookup_join
from velolake.plans.hourly import flow_hours
from velolake.session import materialize
from velolake.sources.files import create_literal_df

TERMS = ("temperature", "wind", "adverse")

_RATE_RATIO_SCHEMA = "term string, rate_ratio double, flow_hours bigint"
_MOST_NEWTON_STEPS = 60
_CONVERGENCE_TOLERANCE = 1e-7
# Initial trust-region radius, on the log-rate scale.
_MAX_STEP_SIZE = 8.0
# Fisher information per departure below which the likelihood is flat in some weather direction.
_MIN_INFORMATION = 1e-9
# Number of cells of the station-by-hour matrix that a task processes at a time.
_CELLS_PER_BLOCK = 2_000_000


def build_weather_terms(dim_weather: DataFrame) -> DataFrame:
    """Return the ``TERMS`` for every hour in which all three are non-null and plausible."""
    is_valid = is_plausible("temperature_celsius") & is_plausible("wind_speed_m_s")
    return dim_weather.where(is_valid & F.col("weather_condition").isNotNull()).select(
        "join_hour",
        F.col("temperature_celsius").alias("temperature"),
        F.col("wind_speed_m_s").alias("wind"),
        F.col("weather_condition")
        .isin(*ADVERSE_CONDITIONS)
        .cast("double")
        .alias("adverse"),
    )


def fit_station_ridge(
    hours: DataFrame, dim_weather: DataFrame, penalty: float = 1.0, min_hours: int = 48
) -> DataFrame:
    """Fit a ridge regression of departures on the unscaled weather terms for each station.

    One aggregation builds the centred normal equations, which are solved as column expressions
    using Cramer's rule.
    """
    variables = (*TERMS, "departures")
    moments = (
        lookup_join(flow_hours(hours), build_weather_terms(dim_weather), "join_hour")
        .groupBy("station_id")
        .agg(
            count("*").alias("flow_hours"),
            *(avg(name).alias(name) for name in variables),
            *(
                (covar_pop(x, y) * count("*")).alias(f"{x}_{y}")
                for x, y in combinations_with_replacement(variables, 2)
            ),
        )
        .where(F.col("flow_hours") >= min_hours)
    )

    def gram_entry(x: str, y: str) -> Column:
        value = F.col("_".join(sorted((x, y), key=variables.index)))
        return value + penalty if x == y else value

    def determinant(columns: list[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [gram_entry(row, col) for col in columns] for row in TERMS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    gram_det = determinant(list(TERMS))
    effects = {
        f"{term}_effect": determinant(
            ["departures" if col == term else col for col in TERMS]
        )
        / gram_det
        for term in TERMS
    }
    intercept = F.col("departures") - sum(
        F.col(term) * F.col(f"{term}_effect") for term in TERMS
    )
    return moments.withColumns(effects).select(
        "station_id", "flow_hours", intercept.alias("intercept"), *effects
    )


def fit_network_rate_ratios(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Estimate the network-wide departure rate ratio per unit of each weather term.

    Fits a Poisson model with station and hour-of-day fixed effects. The station effects have a
    closed form and are profiled out within the tasks, leaving at most 27 parameters for Newton's
    method regardless of network size. The ratios are null if there is no unique finite fit.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    hour = F.col("join_hour")
    terms = build_weather_terms(dim_weather).withColumns(
        {
            "hour_number": floor_div(epoch_micros(hour), MICROS_PER_HOUR),
            "hour_of_day": F.hour(hour),
        }
    )
    stations = materialize(
        lookup_join(flow_hours(hours), terms.select(hour, "hour_number"), "join_hour")
        .groupBy("station_id")
        .agg(
            collect_list(struct("hour_number", "departures")).alias("hours"),
            F.sum("departures").alias("departures"),
        )
    )
    # One row per clock hour, so the collected size depends only on the date range.
    hourly_totals = (
        stations.select(inline("hours"))
        .groupBy("hour_number")
        .agg(count("*").alias("flow_hours"), F.sum("departures").alias("departures"))
        .join(terms.drop("join_hour"), "hour_number")
        .toPandas()
        .sort_values("hour_number")
    )
    exposures = stations.where("departures > 0").select(
        "hours.hour_number", "departures"
    )
    ratios = _fit_ratios(exposures, hourly_totals) or [None] * len(TERMS)
    num_flow_hours = int(hourly_totals["flow_hours"].sum())
    rows = [
        (term, ratio, num_flow_hours) for term, ratio in zip(TERMS, ratios, strict=True)
    ]
    return create_literal_df(hours.sparkSession, rows, _RATE_RATIO_SCHEMA)


class _Likelihood(NamedTuple):
    """The log-likelihood per departure at one point, with its gradient and negative Hessian."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def _fit_ratios(
    exposures: DataFrame, hourly_totals: pd.DataFrame
) -> list[float] | None:
    # Hours of the day with no departures have a zero factor and carry no weather information.
    by_hour_of_day = hourly_totals.groupby("hour_of_day")[
        ["departures", "flow_hours"]
    ].sum()
    active_hours = by_hour_of_day[by_hour_of_day["departures"] > 0]
    hourly_totals = hourly_totals[hourly_totals["hour_of_day"].isin(active_hours.index)]
    weather = hourly_totals[list(TERMS)].to_numpy(dtype=float)
    if hourly_totals.empty or not np.ptp(weather, axis=0).all():
        return None

    scale, num_terms = weather.std(axis=0), len(TERMS)
    hour_dummies = (
        hourly_totals["hour_of_day"].to_numpy()[:, None]
        == active_hours.index.to_numpy()
    )
    design = np.hstack([(weather - weather.mean(axis=0)) / scale, hour_dummies])

    weights = np.r_[
        np.zeros(num_terms),
        np.log(active_hours["departures"] / active_hours["flow_hours"]),
    ]
    current = _compute_likelihood(exposures, hourly_totals, design, weights)
    radius = _MAX_STEP_SIZE
    for _ in range(_MOST_NEWTON_STEPS):
        # Damping keeps the step within the trust region. It never reaches zero, because the
        # hourly factors are only identified up to a common multiple.
        gradient_norm = np.linalg.norm(current.gradient)
        damping = gradient_norm / radius + 1e-12
        covariance = np.linalg.inv(current.information + damping * np.eye(len(weights)))
        step = covariance @ current.gradient
        min_eigenvalue = 1 / np.linalg.eigvalsh(covariance[:num_terms, :num_terms])[-1]
        if max(min_eigenvalue, gradient_norm) < _MIN_INFORMATION:
            return None
        if (
            np.abs(step[:num_terms]).max() < _CONVERGENCE_TOLERANCE
            and min_eigenvalue > 2 * damping
        ):
            return np.exp((weights + step)[:num_terms] / scale).tolist()
        candidate = _compute_likelihood(
            exposures, hourly_totals, design, weights + step
        )
        if candidate.value >= current.value - 1e-12:
            current = candidate
            weights = weights + step
            radius = 2 * radius
        else:
            radius = np.linalg.norm(step) / 2
    raise ArithmeticError(
        f"The Poisson fit did not settle in {_MOST_NEWTON_STEPS} steps"
    )


def _compute_likelihood(
    exposures: DataFrame,
    hourly_totals: pd.DataFrame,
    design: np.ndarray,
    weights: np.ndarray,
) -> _Likelihood:
    """Evaluate the likelihood in one pass over the stations, with one fixed-size vector per task."""
    hour_numbers = hourly_totals["hour_number"].to_numpy()
    observed = hourly_totals["departures"].to_numpy()
    log_rates = design @ weights
    num_params = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hour_lookup = pd.Index(hour_numbers)
        stations_per_block = _CELLS_PER_BLOCK // len(design) + 1
        expected = np.zeros(len(design))
        outer_products = np.zeros((num_params, num_params))
        normalizer = 0.0
        for batch in batches:
            for block in pa.table(batch).to_batches(stations_per_block):
                hour_lists = block["hour_number"]
                departures = block["departures"].to_numpy()
                station_idx = np.repeat(
                    np.arange(len(block)), hour_lists.value_lengths()
                )
                hour_idx = hour_lookup.get_indexer(hour_lists.flatten().to_numpy())
                logits = np.full((len(block), len(design)), -np.inf)
                logits[station_idx[hour_idx >= 0], hour_idx[hour_idx >= 0]] = log_rates[
                    hour_idx[hour_idx >= 0]
                ]
                max_logits = logits.max(axis=1)
                rates = np.exp(logits - max_logits[:, None])
                probs = rates / rates.sum(axis=1, keepdims=True)
                feature_means = probs @ design
                expected += departures @ probs
                outer_products += feature_means.T @ (
                    departures[:, None] * feature_means
                )
                normalizer += departures @ (max_logits + np.log(rates.sum(axis=1)))
        information = design.T @ (expected[:, None] * design) - outer_products
        sums = np.r_[normalizer, expected @ design, information.ravel()]
        yield pa.record_batch({"position": np.arange(len(sums)), "part": sums})

    partial_sums = exposures.mapInArrow(
        compute_partial_sums, "position bigint, part double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(
                partial_sums.groupBy("position").sum("part").collect()
            )
        ]
    )
    total_departures = observed.sum()
    return _Likelihood(
        (observed @ log_rates - sums[0]) / total_departures,
        (observed @ design - sums[1 : num_params + 1]) / total_departures,
        sums[num_params + 1 :].reshape(num_params, num_params) / total_departures,
    )
