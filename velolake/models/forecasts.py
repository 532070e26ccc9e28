"""Stock, stress and demand forecasting.

Each model has two layers: a table of station baselines, which grows with the network and stays in
Spark, and a few global weights that combine those baselines with current stock and weather.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    when,
)

from velolake.functions.stock import is_stressed
from velolake.functions.times import next_hour, timestamp_literal
from velolake.functions.weather import ADVERSE, null_if_implausible
from velolake.models.habits import (
    fit_baselines,
    with_baselines,
    with_local_slot,
    downweight_outliers,
)
from velolake.plans.hourly import station_time_window, with_flow, with_weather
from velolake.session import kept_in_place, materialize
from velolake.sources import files

# Defaults for missing or implausible readings, also used to center the weather features.
BASELINE_WEATHER = {"temperature_celsius": 10.0, "wind_speed_m_s": 4.0}

INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = "feature string, weight double"
_L2_PENALTY = 1e-5
# Above this scale, errors are measured relative to station size so no station dominates the fit.
_REFERENCE_SCALE = 64
_MAX_LOG_ODDS = 10.0
_OUTCOME_COLUMNS = ("previous_bikes", "nb_bikes", "departures", "is_stressed")


@dataclass(frozen=True)
class ForecastTarget:
    """The label, features, GLM family and row filter that define a forecasting task."""

    label: Callable[[], Column]
    features: Callable[[], dict[str, Column]]
    family: str = "gaussian"
    applies: Callable[[], Column] = lambda: lit(True)


@dataclass(frozen=True)
class Forecaster:
    """A trained forecasting model."""

    target: ForecastTarget
    habits: DataFrame
    weights: dict[str, float]

    @classmethod
    def train(
        cls, target: ForecastTarget, examples: DataFrame, path: str
    ) -> "Forecaster":
        """Train on ``examples`` and save the model under ``path``."""
        weighted_df = downweight_outliers(examples, "previous_change")
        with kept_in_place(
            fit_baselines(weighted_df, F.max("scale").alias("scale"))
        ) as baselines:
            saved_baselines = files.replace_parquet(baselines, f"{path}/habits")
            features_df = with_baselines(
                weighted_df.filter(target.applies()), baselines, in_sample=True
            )
            weights = _fit(features_df, target)
        weights_df = files.create_literal_df(
            saved_baselines.sparkSession, weights.items(), _WEIGHTS_SCHEMA
        )
        files.replace_parquet(weights_df.coalesce(1), f"{path}/weights")
        return cls(target, saved_baselines, weights)

    @classmethod
    def load(
        cls, spark: SparkSession, target: ForecastTarget, path: str
    ) -> "Forecaster":
        """Load the model that ``train`` saved under ``path``."""
        weights = dict(spark.read.parquet(f"{path}/weights").collect())
        return cls(target, spark.read.parquet(f"{path}/habits"), weights)

    def score(self, examples: DataFrame) -> DataFrame:
        """Filter to the examples the target applies to and add the prediction as ``score``."""
        terms = (
            self.weights.get(name, 0.0) * feature
            for name, feature in self.target.features().items()
        )
        score = sum(terms, lit(self.weights[INTERCEPT]))
        if self.target.family == "binomial":
            score = 1 / (1 + exp(-score))
        features_df = with_baselines(
            examples.filter(self.target.applies()), self.habits
        )
        return features_df.withColumn("score", score)


def build_forecast_examples(hours: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Return flow hours with their local time slot, lagged net change and weather features."""
    flows = (
        with_flow(hours)
        .withColumn("previous_change", lag("net_change").over(station_time_window()))
        .filter("is_flow_hour")
    )
    return with_weather(with_local_slot(flows), dim_weather).select(
        "station_id",
        "join_hour",
        "local_weekend",
        "local_hour",
        "nb_bikes",
        "net_change",
        "turnover",
        "departures",
        "previous_bikes",
        "previous_docks",
        "previous_empty_docks",
        coalesce("previous_change", lit(0)).alias("previous_change"),
        col("state").isNotNull().alias("is_stressed"),
        (col("weather_class") == ADVERSE).cast("double").alias("adverse"),
        *(
            coalesce(null_if_implausible(name) - baseline, lit(0.0)).alias(name)
            for name, baseline in BASELINE_WEATHER.items()
        ),
    )


def lag_weather_one_hour(dim_weather: DataFrame) -> DataFrame:
    """Shift each weather row's join key to the next hour, when its data is fully available."""
    return dim_weather.withColumn("join_hour", next_hour(col("join_hour")))


def next_hour_bikes(
    hours: DataFrame, dim_weather: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on data before ``cutoff``, then predict bike counts one hour ahead for the rest."""
    scored = _backtest(
        STOCK_CHANGE, hours, lag_weather_one_hour(dim_weather), cutoff, path
    )
    predicted = greatest(col("previous_bikes") + col("score"), lit(0.0))
    return scored.select(
        "station_id",
        "join_hour",
        "previous_bikes",
        col("nb_bikes").alias("actual_bikes"),
        predicted.alias("predicted_bikes"),
    )


def stress_risk(
    hours: DataFrame, dim_weather: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on data before ``cutoff``, then predict unstressed stations' next-hour stress risk."""
    return _backtest(
        STRESS, hours, lag_weather_one_hour(dim_weather), cutoff, path
    ).select(
        "station_id",
        "join_hour",
        col("is_stressed").alias("became_stressed"),
        col("score").alias("risk"),
    )


def day_ahead_departures(
    hours: DataFrame, dim_weather: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on data before ``cutoff``, then predict departures from calendar and weather only."""
    return _backtest(DEPARTURES, hours, dim_weather, cutoff, path).select(
        "station_id",
        "join_hour",
        col("departures").alias("actual_departures"),
        greatest("score", lit(0.0)).alias("predicted_departures"),
    )


def _backtest(
    target: ForecastTarget,
    hours: DataFrame,
    dim_weather: DataFrame,
    cutoff: datetime,
    path: str,
) -> DataFrame:
    """Train before ``cutoff`` and score the rest, partitioning by station once for both steps."""
    is_training = col("join_hour") < timestamp_literal(cutoff)
    with kept_in_place(build_forecast_examples(hours, dim_weather)) as examples:
        model = Forecaster.train(target, examples.filter(is_training), path)
        scored = model.score(examples.filter(~is_training))
        return materialize(
            scored.select("station_id", "join_hour", *_OUTCOME_COLUMNS, "score")
        )


def _fit(features_df: DataFrame, target: ForecastTarget) -> dict[str, float]:
    """Fit the intercept and feature weights, rounded so they do not depend on summation order."""
    features = target.features()
    values = array(*(value.cast("double") for value in features.values()))
    label = target.label().cast("double").alias("label")
    weight = col("trust") * least(_REFERENCE_SCALE / col("scale"), lit(1.0)) ** 2
    vectors = array_to_vector(values).alias("features")
    training_df = features_df.select(label, vectors, weight.alias("weight"))
    # Least squares needs only one pass, so materialize the features only for iterative fits.
    if target.family != "gaussian":
        training_df = materialize(training_df)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        if target.family == "binomial":
            return {INTERCEPT: _MAX_LOG_ODDS if max_label else -_MAX_LOG_ODDS}
        return {INTERCEPT: max_label or 0.0}

    regression = GeneralizedLinearRegression(
        family=target.family, regParam=_L2_PENALTY, tol=1e-2
    )
    model = regression.setWeightCol("weight").fit(training_df)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients, strict=True)),
    }
    return {name: round(float(weight), 6) for name, weight in weights.items()}


def _previous_free_docks() -> Column:
    """Return the number of free, working docks in the previous hour."""
    nominal_free_docks = col("previous_docks").cast("bigint") - col("previous_bikes")
    return greatest(coalesce("previous_empty_docks", nominal_free_docks), lit(0))


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving transform that is linear near zero and logarithmic in the tails."""
    return signum(value) * asinh(F.abs(value))


def _weather_interactions(name: str, value: Column) -> dict[str, Column]:
    """Return ``value`` and its interaction terms with each weather feature."""
    interactions = {
        f"{name}_by_{feature}": value * col(feature)
        for feature in ("adverse", *BASELINE_WEATHER)
    }
    return {name: value, **interactions}


def _stock_features() -> dict[str, Column]:
    bikes = greatest("previous_bikes", lit(0))
    drift = col("usual_net_change")
    turnover = col("usual_turnover") + 0.5
    clipped_drift = least(greatest(drift, -bikes), _previous_free_docks())
    baseline_deficit = col("usual_previous_bikes") - bikes
    return {
        **_weather_interactions("possible_drift", clipped_drift),
        "drift": drift,
        "adjacent_drift": col("adjacent_net_change"),
        "momentum": col("previous_change"),
        "pull_to_habit": baseline_deficit
        * col("usual_turnover")
        / (bikes + _previous_free_docks() + turnover),
        "pull_to_half": turnover
        * (_previous_free_docks() - bikes)
        / (bikes + _previous_free_docks() + 1),
        "near_empty": turnover * exp(-bikes / turnover),
        "near_full": turnover * exp(-_previous_free_docks() / turnover),
    }


def _stress_features() -> dict[str, Column]:
    drift = col("usual_net_change")
    turnover = (col("usual_turnover") + col("adjacent_turnover")) / 2 + 0.3
    bikes = greatest("previous_bikes", lit(0))
    nominal_free_docks = greatest(col("previous_docks").cast("bigint") - bikes, lit(0))
    # A station with a broken dock cannot reach its nominal capacity.
    can_fill = _previous_free_docks() >= nominal_free_docks
    empty_margin = bikes + drift
    full_margin = nominal_free_docks - drift
    fills_first = can_fill & (full_margin < empty_margin)
    margin = when(fills_first, full_margin).otherwise(empty_margin)
    distance_to_stress = when(fills_first, nominal_free_docks).otherwise(bikes)
    return {
        "margin": _signed_log(margin / turnover),
        "steps": log1p(distance_to_stress),
        "steps_by_bustle": sqrt(distance_to_stress / turnover),
        "bustle": log(turnover),
        "station_bustle": log1p("station_turnover"),
        "fills_first": fills_first.cast("double"),
        "momentum": _signed_log(
            when(fills_first, 1).otherwise(-1) * col("previous_change")
        ),
        **{name: col(name) for name in ("adverse", *BASELINE_WEATHER)},
    }


def _departure_features() -> dict[str, Column]:
    return {
        **_weather_interactions("usual", col("usual_departures")),
        **_weather_interactions("adjacent", col("adjacent_departures")),
        "usual_turnover": col("usual_turnover"),
        "adjacent_turnover": col("adjacent_turnover"),
        "station": col("station_departures"),
    }


STOCK_CHANGE = ForecastTarget(lambda: col("net_change"), _stock_features)
DEPARTURES = ForecastTarget(lambda: col("departures"), _departure_features)
STRESS = ForecastTarget(
    lambda: col("is_stressed"),
    _stress_features,
    family="binomial",
    applies=lambda: ~is_stressed(col("previous_bikes"), col("previous_docks")),
)
