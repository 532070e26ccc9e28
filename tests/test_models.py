"""Validate fitted models against dense solvers and synthetic data with known parameters."""

import numpy as np
import pandas as pd
import pytest

from tests.support import tables
from tests.support.compare import ask, collect_sorted_rows
from tests.support.tables import make_reading, weather
from velolake.models import queries, weather_effects
from velolake.operators import clustering

TERMS = ["temperature", "wind", "adverse"]
FLOWS_IN_KNOWN_WEATHER_SQL = """
    SELECT station_id, hour_of_day, departures, temperature_celsius AS temperature,
           wind_speed_m_s AS wind, (weather_class = 'adverse')::INTEGER AS adverse
    FROM changes_in_weather
    WHERE departures IS NOT NULL AND weather_condition IS NOT NULL
      AND temperature BETWEEN -60 AND 60 AND wind BETWEEN 0 AND 75
"""


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_occupancy_profiles(folder: str) -> pd.DataFrame:
    means = ask(
        folder,
        """SELECT station_id, hour_of_day, avg(nb_bikes / nb_docks) AS occupancy
           FROM station_hours WHERE nb_docks > 0 GROUP BY ALL""",
    )
    return means.pivot(
        index="station_id", columns="hour_of_day", values="occupancy"
    ).dropna()


def test_station_regressions_match_ridge_regression(spark, folder):
    expected = {}
    for station, rows in ask(folder, FLOWS_IN_KNOWN_WEATHER_SQL).groupby("station_id"):
        if len(rows) >= 48:
            design = np.vstack([np.c_[np.ones(len(rows)), rows[TERMS]], np.eye(4)[1:]])
            coefficients = np.linalg.lstsq(design, np.r_[rows.departures, 0, 0, 0])[0]
            expected[station] = pytest.approx((len(rows), *coefficients), abs=1e-9)
    actual = queries.station_weather_regression(spark, folder).collect()
    assert expected and {row.station_id: row[1:] for row in actual} == expected


def test_network_model_matches_one_hot_encoded_poisson_regression(spark, sample_folder):
    flows = ask(sample_folder, FLOWS_IN_KNOWN_WEATHER_SQL)
    rows = flows[flows.groupby("station_id").departures.transform("sum") > 0]
    dummies = pd.get_dummies(rows.station_id), pd.get_dummies(
        rows.hour_of_day, drop_first=True
    )
    design = np.hstack([rows[TERMS], *dummies]).astype(float)
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        mean = np.exp(design @ weights)
        gradient = design.T @ (rows.departures.to_numpy() - mean)
        step = np.linalg.solve(design.T @ (mean[:, None] * design), gradient)
        weights += step / max(1, np.abs(step).max())

    actual = (
        queries.network_weather_demand_model(spark, sample_folder)
        .toPandas()
        .set_index("term")
    )
    np.testing.assert_allclose(actual.rate_ratio[TERMS], np.exp(weights[:3]), rtol=1e-9)
    assert set(actual.flow_hours) == {len(flows)}


@pytest.mark.parametrize(
    "flaw", [None, "never adverse", "no riders in rain", "rain on schedule"]
)
def test_network_model_is_null_exactly_when_there_is_no_unique_fit(
    spark, tmp_path, flaw
):
    rng = np.random.default_rng(6)
    hours = np.arange(240)
    is_rainy = {"never adverse": hours < 0, "rain on schedule": hours % 24 > 17}.get(
        flaw, rng.random(len(hours)) < 0.3
    )
    # There are no hires before 05:00, so those hours have an hour-of-day factor of 0.
    hires = rng.poisson(2, len(hours)) * (hours % 24 >= 5)
    stock = 900 - np.cumsum(hires * ~is_rainy if flaw == "no riders in rain" else hires)
    measurements = [
        {"temperature_celsius": rng.uniform(0, 20), "wind_speed_m_s": rng.uniform(0, 9)}
        for _ in hours
    ]
    folder = tables.write(
        tmp_path,
        station_readings=[
            make_reading("A", hour, int(stock[hour]), 900) for hour in hours.tolist()
        ],
        weather_readings=[
            weather(hour, "Rain" if is_rainy[hour] else "Fog", **measurements[hour])
            for hour in hours.tolist()
        ],
    )
    ratios = queries.network_weather_demand_model(spark, folder).toPandas().rate_ratio
    assert ratios.isna().tolist() == [flaw is not None] * 3


def test_similar_stations_has_high_recall(spark, large_folder):
    profiles = load_occupancy_profiles(large_folder)
    actual = queries.similar_stations(spark, large_folder).toPandas()
    vectors, peer_vectors = (
        profiles.loc[actual[column]].to_numpy() for column in ("station_id", "peer_id")
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(vectors - peer_vectors, axis=1), atol=1e-9
    )
    kth_distances = np.array(
        [
            np.sort(np.linalg.norm(profiles.to_numpy() - row, axis=1))[5]
            for row in vectors
        ]
    )
    assert (
        len(actual) == 5 * len(profiles)
        and (actual.distance <= kth_distances + 1e-9).mean() >= 0.95
    )


def test_usage_cluster_inertia_is_close_to_best_of_random_restarts(spark, folder):
    profiles = load_occupancy_profiles(folder)
    centred = profiles.sub(profiles.mean(axis=1), axis=0)
    result = collect_sorted_rows(queries.station_usage_clusters(spark, folder))
    assert result == collect_sorted_rows(queries.station_usage_clusters(spark, folder))
    stations, clusters, distances = map(np.array, zip(*result, strict=True))
    assert list(stations) == sorted(centred.index) and list(pd.unique(clusters)) == [
        0,
        1,
        2,
        3,
    ]

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            centred - centred.groupby(labels).transform("mean"), axis=1
        )

    np.testing.assert_allclose(
        distances, compute_centroid_distances(clusters), atol=1e-8
    )
    for seed in range(40):
        centroids = centred.sample(4, random_state=seed).to_numpy()
        for _ in range(15):
            nearest = (
                ((centred.to_numpy()[:, None] - centroids) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
            centroids = centred.groupby(nearest).mean().to_numpy()
        assert (distances**2).sum() <= 1.05 * (
            compute_centroid_distances(nearest) ** 2
        ).sum()


def test_latent_rates_recover_true_rates_from_net_changes(spark, tmp_path):
    # Simulate riders at known hourly rates, halved in rain. Hires fail at an empty station
    # and returns fail at a full one.
    true_rates = {
        "balanced": (3.0, 3.0),
        "starved": (4.0, 2.0),
        "saturated": (1.0, 2.5),
    }
    rng = np.random.default_rng(8)
    docks = 30
    hours = range(24 * 70)
    is_rainy = rng.random(len(hours)) < 0.3
    rows = []
    for station, (hires, returns) in true_rates.items():
        bikes = docks // 2
        for hour in hours:
            riders = rng.poisson((hires + returns) * (0.5 if is_rainy[hour] else 1))
            for is_hire in rng.random(riders) < hires / (hires + returns):
                bikes = min(max(bikes + (-1 if is_hire else 1), 0), docks)
            rows.append(make_reading(station, hour, bikes, docks))
    weather_rows = [
        weather(hour, "Rain" if is_rainy[hour] else "Clear") for hour in hours
    ]
    folder = tables.write(
        tmp_path, station_readings=rows, weather_readings=weather_rows
    )

    rates = queries.latent_hire_return_rates(spark, folder).toPandas()
    assert len(rates) == len(true_rates) * 48
    assert rates.adverse_factor.mean() == pytest.approx(0.5, abs=0.15)
    weekday_rates = (
        rates[rates.day_type == "weekday"].groupby("station_id").mean(numeric_only=True)
    )
    for station, (hires, returns) in true_rates.items():
        actual = weekday_rates.loc[station]
        assert (actual.hire_rate, actual.return_rate) == pytest.approx(
            (hires, returns), rel=0.25
        )
        assert (
            actual.observed_departures < hires / 2
            and actual.observed_arrivals < returns / 2
        )


def test_latent_rates_for_busy_hub_are_within_reported_error(spark, tmp_path):
    # Simulate 200 hires an hour, with more returns than hires before noon and fewer after.
    rng = np.random.default_rng(9)
    hours = np.arange(168, 24 * 77)
    return_rates = np.where(hours % 24 < 12, 240, 160)
    stock = 4_000 + np.cumsum(rng.poisson(return_rates) - rng.poisson(200, len(hours)))
    rows = [
        make_reading("hub", int(hour), int(bikes), 8_000)
        for hour, bikes in zip(hours, stock)
    ]
    folder = tables.write(tmp_path, station_readings=rows, weather_readings=[])

    rates = queries.latent_hire_return_rates(spark, folder).toPandas()
    assert rates.hire_rate.mean() == pytest.approx(200, rel=0.1)
    assert ((rates.hire_rate - 200).abs() <= 2 * rates.hire_rate_error).mean() >= 0.85


def test_poisson_fit_raises_when_not_converged(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(weather_effects, "_MOST_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        queries.network_weather_demand_model(spark, sample_folder)


def test_k_means_scores_small_sample_initializations_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SAMPLE_VECTORS", 12)
    rng = np.random.default_rng(10)
    centroids = np.array([[0, 0], [0, 8], [30, 0], [30, 8]])
    points = [
        (n, (centroids[n % 4] + rng.normal(size=2) / 2).tolist()) for n in range(2_000)
    ]
    points_df = spark.createDataFrame(points, "name int, point array<double>")
    members_df = clustering.k_means(points_df, "name", "point", 4).members
    assert collect_sorted_rows(members_df, "name", "cluster_id") == [
        (n, n % 4) for n in range(2_000)
    ]
