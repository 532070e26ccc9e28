"""Queries that train and apply the models on the silver history in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velolake.models import (
    chains,
    forecasts,
    imputation,
    latent_rates,
    profiles,
    weather_effects,
)
from velolake.plans.hourly import History
from velolake.session import new_scratch_path
from velolake.sources import files

# Forecasts train on the hours before this cutoff and predict the hours at or after it.
BACKTEST_CUTOFF = datetime(2024, 11, 4)


def next_hour_bikes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-hour stock model; return its predictions with the actuals."""
    history = History(spark, data_dir)
    model_path = new_scratch_path(spark, "stock_model")
    return forecasts.next_hour_bikes(
        history.hours, history.weather, BACKTEST_CUTOFF, model_path
    )


def station_stress_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of stations becoming empty or full; return risks with the actuals."""
    history = History(spark, data_dir)
    model_path = new_scratch_path(spark, "stress_model")
    return forecasts.stress_risk(
        history.hours, history.weather, BACKTEST_CUTOFF, model_path
    )


def day_ahead_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of hourly departures; return its predictions with the actuals."""
    history = History(spark, data_dir)
    model_path = new_scratch_path(spark, "demand_model")
    return forecasts.day_ahead_departures(
        history.hours, history.weather, BACKTEST_CUTOFF, model_path
    )


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute stock for missing hours, and for a 10% holdout used to measure the error."""
    history = History(spark, data_dir)
    return imputation.impute_with_holdout(history.hours, history.weather)


def station_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each station's departures on temperature (Celsius), wind (m/s) and adverse weather."""
    history = History(spark, data_dir)
    return weather_effects.fit_station_ridge(history.hours, history.weather)


def network_weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide rate ratios for temperature, wind and adverse weather."""
    history = History(spark, data_dir)
    return weather_effects.fit_network_rate_ratios(history.hours, history.weather)


def stress_chance_by_fill_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-hour probabilities of becoming empty and full from each quarter of capacity."""
    return chains.compute_stress_probabilities(History(spark, data_dir).hours)


def latent_hire_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly hire and return demand from each station's net stock changes."""
    history = History(spark, data_dir)
    return latent_rates.estimate_hire_and_return_rates(history.hours, history.weather)


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, find the five stations with the most similar daily occupancy profile."""
    return profiles.find_similar_stations(
        profiles.build_occupancy_profiles(History(spark, data_dir).hours)
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to four usage clusters, and write each cluster's centre and size."""
    result = profiles.cluster_usage_profiles(
        profiles.build_occupancy_profiles(History(spark, data_dir).hours)
    )
    files.replace_parquet(result.clusters, new_scratch_path(spark, "usage_types"))
    return result.members
