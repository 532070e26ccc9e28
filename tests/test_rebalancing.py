"""Check that rebalancing plans are feasible and compare them with brute-force solutions."""

import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.support import tables
from tests.support.compare import ask, collect_sorted_rows
from tests.support.tables import make_reading
from velolake.functions.geo import distance_matrix
from velolake.plans.hourly import History
from velolake.rebalancing import pairing, queries, routes, transfers

PAIR_CANDIDATES_SQL = """
    SELECT giver.join_hour, giver.station_id, other_id, distance_m,
           least(giver.nb_docks, taker.nb_docks) // 2 AS bikes
    FROM station_hours AS giver
    JOIN distances ON distances.station_id = giver.station_id AND distance_m <= 2000
    JOIN station_hours AS taker ON taker.station_id = other_id AND taker.join_hour = giver.join_hour
    WHERE giver.state = 'full' AND taker.state = 'empty' AND bikes >= 1
    ORDER BY distance_m, giver.station_id, other_id
"""


@pytest.mark.parametrize(
    ("folder", "tile_degrees"),
    [("sample_folder", 0.25), ("awkward_folder", 0.25), ("awkward_folder", 0.002)],
)
def test_closest_pairs_equal_sequential_greedy_matching(
    request, spark, folder, tile_degrees
):
    folder = request.getfixturevalue(folder)
    expected, matched = [], set()
    for hour, source_id, target_id, *metrics in ask(
        folder, PAIR_CANDIDATES_SQL
    ).itertuples(index=False):
        if not {(hour, source_id), (hour, target_id)} & matched:
            matched |= {(hour, source_id), (hour, target_id)}
            expected.append((hour, source_id, target_id, *metrics))
    history = History(spark, folder)
    pairs_df = pairing.closest_pairs(
        history.hours, history.positions, tile_degrees=tile_degrees
    )
    assert expected and collect_sorted_rows(pairs_df) == sorted(expected)


def compute_optimal_saving(
    saving: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> float:
    """Compute the maximum total saving using Bellman-Ford augmenting paths, one bike at a time."""
    flow = np.zeros_like(saving)
    while True:
        row_gain = np.where(flow.sum(axis=1) < supply, 0.0, -np.inf)
        column_gain = np.full(len(demand), -np.inf)
        prev_row = np.full(len(demand), -1)
        prev_column = np.full(len(supply), -1)
        while (
            improved := (forward := row_gain[:, None] + saving).max(axis=0)
            > column_gain
        ).any():
            prev_row[improved] = forward.argmax(axis=0)[improved]
            column_gain = forward.max(axis=0)
            backward = np.where(flow > 0, column_gain - saving, -np.inf)
            prev_column = np.where(
                backward.max(axis=1) > row_gain, backward.argmax(axis=1), prev_column
            )
            row_gain = np.maximum(row_gain, backward.max(axis=1))
        gains = np.where(flow.sum(axis=0) < demand, column_gain, -np.inf)
        if gains.max() <= 0:
            return (flow * saving).sum()
        column = gains.argmax()
        while column >= 0:
            row = prev_row[column]
            flow[row, column] += 1
            if (column := prev_column[row]) >= 0:
                flow[row, column] -= 1


@pytest.mark.parametrize("seed", range(20))
def test_transportation_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    num_sources, num_targets = rng.integers(1, 12, 2)
    saving = np.maximum(rng.integers(-10, 20, (num_sources, num_targets)), 0)
    supply = rng.integers(1, 9, num_sources)
    demand = rng.integers(1, 9, num_targets)
    flow = transfers.solve_transportation_problem(saving, supply, demand)
    assert flow.min() >= 0
    assert (flow.sum(axis=1) <= supply).all() and (flow.sum(axis=0) <= demand).all()
    assert (flow * saving).sum() == compute_optimal_saving(saving, supply, demand)


@pytest.fixture
def corridor_folder(tmp_path):
    """Write a balanced network that is 45 km long and spans many spatial partitions.

    Two locations each have many stations with identical coordinates.
    """
    rng = random.Random(2)
    positions = [(47.2 + rng.random() * 0.01, rng.random() * 0.6) for _ in range(300)]
    positions += [(47.2, 0.3)] * 100 + [(47.201, 0.3)] * 50
    rows = [
        make_reading(
            f"S{index}", 1, rng.randrange(9), 8, latitude=latitude, longitude=longitude
        )
        for index, (latitude, longitude) in enumerate(positions)
    ]
    return tables.write(tmp_path, station_readings=rows)


@pytest.mark.parametrize(
    "folder", ["sample_folder", "awkward_folder", "corridor_folder"]
)
def test_transfer_plan_is_feasible_and_near_optimal(request, spark, folder):
    folder = request.getfixturevalue(folder)
    stations = ask(
        folder,
        """SELECT station_id, latitude, longitude, last_bikes - total_docks // 2 AS surplus
           FROM located WHERE total_docks > 0 AND last_bikes >= 0""",
    ).set_index("station_id")
    sources = stations[stations.surplus > 0]
    targets = stations[stations.surplus < 0]
    distances = distance_matrix(sources.to_numpy()[:, :2], targets.to_numpy()[:, :2])
    plan = queries.rebalancing_transfer_plan(spark, folder).toPandas()

    pairs = list(zip(plan.from_station_id, plan.to_station_id, strict=True))
    distance_lookup = pd.DataFrame(distances, sources.index, targets.index)
    assert plan.distance_m.tolist() == [distance_lookup.at[pair] for pair in pairs]
    assert (
        len(set(pairs)) == len(plan)
        and plan.bikes.min() > 0
        and plan.distance_m.max() <= 2_000
    )
    for station_col in ("from_station_id", "to_station_id"):
        bikes_moved = plan.groupby(station_col).bikes.sum()
        assert (bikes_moved <= stations.surplus.abs()[bikes_moved.index]).all()

    baseline_cost = -2_500 * targets.surplus.sum()
    saving = np.where(distances <= 2_000, 2_500 - distances, 0)
    optimal_cost = baseline_cost - compute_optimal_saving(
        saving, sources.surplus.to_numpy(), -targets.surplus.to_numpy()
    )
    assert (
        optimal_cost
        <= baseline_cost - (plan.bikes * (2_500 - plan.distance_m)).sum()
        <= 1.05 * optimal_cost
    )


@pytest.mark.parametrize(
    "folder", ["sample_folder", "awkward_folder", "corridor_folder"]
)
def test_routes_visit_every_stressed_station_once_within_truck_limits(
    request, spark, folder
):
    folder = request.getfixturevalue(folder)
    truck = routes.DEFAULT_TRUCK
    expected = ask(
        folder,
        """SELECT join_hour::DATE AS day, station_id, if(state = 'full', 'pick_up', 'drop_off')
           FROM station_hours JOIN located USING (station_id)
           QUALIFY join_hour = max(join_hour) OVER (PARTITION BY station_id, day)
               AND state IS NOT NULL AND nb_docks >= 2""",
    )
    stops = queries.truck_routes(spark, folder).toPandas().sort_values("stop_number")
    visits = stops[["service_date", "station_id", "action"]]
    assert sorted(visits.to_numpy().tolist()) == sorted(expected.to_numpy().tolist())

    for _, route in stops.groupby(["service_date", "route_id"]):
        assert route.stop_number.tolist() == list(range(1, len(route) + 1))
        assert len(route) <= truck.most_stops
        loads = np.r_[route.load_before.iloc[0], route.load_after]
        assert loads.min() == 0 and loads.max() <= truck.capacity
        assert (
            np.diff(loads) == route.bikes.where(route.action == "pick_up", -route.bikes)
        ).all()
        positions = route[["latitude", "longitude"]].to_numpy()
        legs = [0, *distance_matrix(positions, positions).diagonal(1)]
        assert route.leg_m.tolist() == legs and set(route.route_m) == {sum(legs)}


def test_route_stop_order_is_near_optimal(spark, sample_folder):
    stops = queries.truck_routes(spark, sample_folder).toPandas()
    actual_distance = optimal_distance = 0
    for _, route in stops.groupby(["service_date", "route_id"]):
        if len(route) > 8:
            continue
        positions = route[["latitude", "longitude"]].to_numpy()
        orders = np.array(list(permutations(range(len(route)))))
        lengths = distance_matrix(positions, positions)[
            orders[:, :-1], orders[:, 1:]
        ].sum(axis=1)
        load_deltas = (route.load_after - route.load_before).to_numpy()[orders]
        loads = np.pad(load_deltas.cumsum(axis=1), ((0, 0), (1, 0)))
        optimal_distance += lengths[
            np.ptp(loads, axis=1) <= routes.DEFAULT_TRUCK.capacity
        ].min()
        actual_distance += route.leg_m.sum()
    assert 0 < optimal_distance <= actual_distance <= 1.05 * optimal_distance


def make_station_cluster(
    rng, id_prefix: str, count: int, bikes: int, min_longitude: float
) -> list[dict]:
    """Generate readings for ``count`` stations placed randomly in a square 300 metres wide."""
    positions = (
        (47.2 + rng.random() * 0.0027, min_longitude + rng.random() * 0.004)
        for _ in range(count)
    )
    return [
        make_reading(
            f"{id_prefix}{index}", 1, bikes, latitude=latitude, longitude=longitude
        )
        for index, (latitude, longitude) in enumerate(positions)
    ]


def get_coordinates(rows: list[dict]) -> np.ndarray:
    return np.array([(row["latitude"], row["longitude"]) for row in rows])


@pytest.mark.parametrize("giver_count", [1_200, 2_400])
def test_transfers_between_dense_clusters_are_near_optimal(
    spark, tmp_path, giver_count
):
    rng = random.Random(3)
    sources = make_station_cluster(rng, "G", giver_count, 15, 0.01)
    targets = make_station_cluster(rng, "T", 1_200, 5, 0.0232)
    folder = tables.write(tmp_path, station_readings=sources + targets)
    plan = queries.rebalancing_transfer_plan(spark, folder).toPandas()

    # The eastward distance from the nearest sources gives a lower bound on any plan's cost.
    source_longitude = np.sort(get_coordinates(sources)[:, 1])[-len(targets) :].mean()
    centres = np.array(
        [[47.2027, source_longitude], [47.2027, get_coordinates(targets)[:, 1].mean()]]
    )
    lower_bound = 6_000 * distance_matrix(centres, centres)[0, 1]
    assert (
        plan.bikes.sum() == 6_000
        and (plan.bikes * plan.distance_m).sum() <= 1.1 * lower_bound
    )


def test_transfers_within_dense_cluster_are_near_optimal(spark, tmp_path):
    rng = random.Random(4)
    sources = make_station_cluster(rng, "G", 700, 11, 0.01)
    targets = make_station_cluster(rng, "T", 700, 9, 0.01)
    folder = tables.write(tmp_path, station_readings=sources + targets)
    plan = queries.rebalancing_transfer_plan(spark, folder).toPandas()
    distances = distance_matrix(get_coordinates(sources), get_coordinates(targets))
    ones = np.ones(700, int)
    optimal_cost = (
        transfers.solve_transportation_problem(2_500 - distances, ones, ones)
        * distances
    ).sum()
    assert plan.bikes.sum() == 700 and plan.distance_m.sum() <= 1.1 * optimal_cost


def test_routes_merge_across_spatial_partitions(spark, tmp_path):
    rows = [
        make_reading(f"S{n}", 1, 4 * (n % 2), 4, longitude=0.01 + 0.002 * n)
        for n in range(12)
    ]
    history = History(spark, tables.write(tmp_path, station_readings=rows))
    stops_df = routes.plan_routes(history.hours, history.positions, routes_per_task=4)
    assert collect_sorted_rows(stops_df, "stop_number") == [
        (number,) for number in range(1, 13)
    ]
