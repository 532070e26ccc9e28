"""Tests for model accuracy on held-out hours and for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import tables
from tests.support.compare import ask, assert_same_rows, collect_sorted_rows
from tests.support.tables import make_reading
from velolake.functions.times import timestamp_literal
from velolake.models import forecasts, imputation, queries
from velolake.models.queries import BACKTEST_CUTOFF
from velolake.plans.hourly import History

KEY_COLUMNS = ["station_id", "join_hour"]


@pytest.fixture(scope="module")
def hours(sample_folder):
    return ask(sample_folder, "SELECT * FROM changes").sort_values(KEY_COLUMNS)


@pytest.fixture(scope="module")
def past_and_future(hours):
    flows = hours[hours.net_change.notna()]
    return (
        flows[flows.join_hour < BACKTEST_CUTOFF],
        flows[flows.join_hour >= BACKTEST_CUTOFF],
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(KEY_COLUMNS)


def same_values(actual: pd.DataFrame, expected: pd.DataFrame) -> bool:
    return actual.to_numpy().tolist() == expected.to_numpy().tolist()


def rmse(predicted, actual) -> float:
    return np.sqrt(
        np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)
    )


def test_next_hour_forecast_beats_persistence(spark, sample_folder, past_and_future):
    result = to_sorted_pandas(queries.next_hour_bikes_forecast(spark, sample_folder))
    assert same_values(
        result.iloc[:, :4],
        past_and_future[1][[*KEY_COLUMNS, "previous_bikes", "nb_bikes"]],
    )
    assert result.predicted_bikes.min() >= 0
    persistence_rmse = rmse(result.previous_bikes, result.actual_bikes)
    assert rmse(result.predicted_bikes, result.actual_bikes) <= 0.85 * persistence_rmse


def test_day_ahead_forecast_beats_station_means(spark, sample_folder, past_and_future):
    train, holdout = past_and_future
    result = to_sorted_pandas(queries.day_ahead_demand_forecast(spark, sample_folder))
    assert same_values(result.iloc[:, :3], holdout[[*KEY_COLUMNS, "departures"]])
    assert result.predicted_departures.min() >= 0
    station_means = result.station_id.map(
        train.groupby("station_id").departures.mean()
    ).fillna(0)
    actual = result.actual_departures
    assert rmse(result.predicted_departures, actual) <= 0.9 * rmse(
        station_means, actual
    )


def test_stress_risk_meets_auc_threshold_and_beats_base_rate(
    spark, sample_folder, past_and_future
):
    train, holdout = (split[split.previous_state.isna()] for split in past_and_future)
    result = to_sorted_pandas(queries.station_stress_risk(spark, sample_folder))
    assert same_values(
        result.iloc[:, :3], holdout[KEY_COLUMNS].assign(stressed=holdout.state.notna())
    )
    assert result.risk.between(0, 1).all()
    labels = result.became_stressed
    auc = (result.risk.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= 0.92
    assert rmse(result.risk, labels) <= 0.92 * rmse(train.state.notna().mean(), labels)


def test_imputation_fills_every_gap_and_beats_forward_fill(spark, sample_folder, hours):
    observed = hours[hours.observation_time.dt.second % 10 != 3]
    spans = -observed.groupby("station_id").join_hour.diff(-1) / pd.Timedelta(hours=1)
    gaps = [
        (row.station_id, row.join_hour + pd.Timedelta(hours=step), row.nb_bikes)
        for row in observed.assign(span=spans)[spans.between(2, 24)].itertuples()
        for step in range(1, int(row.span))
    ]
    expected = pd.DataFrame(gaps, columns=[*KEY_COLUMNS, "carried"]).merge(
        hours, "left", KEY_COLUMNS
    )
    result = to_sorted_pandas(queries.impute_missing_hours(spark, sample_folder))
    assert same_values(
        result.iloc[:, :3].fillna(-9), expected[[*KEY_COLUMNS, "nb_bikes"]].fillna(-9)
    )
    holdout = result.dropna()
    actuals = expected.dropna(subset="nb_bikes")
    assert result.imputed_bikes.min() >= 0
    assert rmse(holdout.imputed_bikes, actuals.nb_bikes) <= 0.7 * rmse(
        actuals.carried, actuals.nb_bikes
    )


def override_values(df, condition, **overrides):
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(
    ("predict", "sees_weather"),
    [
        (forecasts.next_hour_bikes, False),
        (forecasts.stress_risk, False),
        (forecasts.day_ahead_departures, True),
    ],
)
def test_predictions_have_no_leakage_from_target_hour(
    spark, awkward_folder, tmp_path, predict, sees_weather
):
    history = History(spark, awkward_folder)
    target_hour = timestamp_literal(BACKTEST_CUTOFF.replace(hour=9))
    at_or_after_target = col("join_hour") >= target_hour

    def collect_predictions(hourly_df, weather_df) -> list[tuple]:
        result_df = predict(hourly_df, weather_df, BACKTEST_CUTOFF, str(tmp_path))
        return collect_sorted_rows(
            result_df.where(col("join_hour") <= target_hour),
            *KEY_COLUMNS,
            result_df.columns[-1],
        )

    perturbed_hourly_df = override_values(
        history.hours, at_or_after_target, nb_bikes=77, nb_docks=77, state="full"
    )
    perturbed_weather_df = override_values(
        history.weather,
        at_or_after_target & lit(not sees_weather),
        temperature_celsius=-30.0,
    )
    expected = collect_predictions(history.hours, history.weather)
    assert (
        expected
        and collect_predictions(
            perturbed_hourly_df.repartition(3), perturbed_weather_df
        )
        == expected
    )


def test_imputation_ignores_held_out_counts(spark, awkward_folder):
    history = History(spark, awkward_folder)
    baseline_df, perturbed_df = (
        imputation.impute_with_holdout(hourly_df, history.weather).drop("actual_bikes")
        for hourly_df in (
            history.hours,
            override_values(history.hours, imputation.is_held_out(), nb_bikes=77),
        )
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(perturbed_df)


def test_loaded_model_scores_match_trained_model(spark, awkward_folder, tmp_path):
    history = History(spark, awkward_folder)
    target = forecasts.STOCK_CHANGE
    examples_df = forecasts.build_forecast_examples(history.hours, history.weather)
    trained = forecasts.Forecaster.train(target, examples_df, str(tmp_path))
    loaded = forecasts.Forecaster.load(spark, target, str(tmp_path))
    assert_same_rows(loaded.score(examples_df), trained.score(examples_df))


def test_forecasts_handle_cold_start_without_history_or_weather(spark, tmp_path):
    after_cutoff = [make_reading("new", 400 + hour, 5 + hour) for hour in range(2)]
    folder = tables.write(tmp_path, station_readings=after_cutoff, weather_readings=[])
    assert queries.next_hour_bikes_forecast(spark, folder).first().predicted_bikes == 5
    assert (
        queries.day_ahead_demand_forecast(spark, folder).first().predicted_departures
        == 0
    )
    assert 0 < queries.station_stress_risk(spark, folder).first().risk < 0.5


def test_forecast_fits_large_stations_despite_counter_overflow(spark, tmp_path):
    rng = np.random.default_rng(1)
    bike_counts = (
        3_000 + 400 * np.sin(np.arange(500) * np.pi / 12) + rng.normal(0, 9, (4, 500))
    )
    bike_counts[0, 200] = 2**31 - 1
    rows = [
        make_reading(f"S{n}", hour, int(bikes), 5_000)
        for (n, hour), bikes in np.ndenumerate(bike_counts)
    ]
    folder = tables.write(tmp_path, station_readings=rows, weather_readings=[])
    result = queries.next_hour_bikes_forecast(spark, folder).toPandas()
    persistence_rmse = rmse(result.previous_bikes, result.actual_bikes)
    assert rmse(result.predicted_bikes, result.actual_bikes) <= 0.5 * persistence_rmse
