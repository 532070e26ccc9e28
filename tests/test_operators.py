"""Compare distributed operators with sequential implementations on skewed synthetic data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import at
from velolake.functions.geo import distance_matrix
from velolake.operators.asof import asof_join
from velolake.operators.clustering import k_means
from velolake.operators.components import with_components
from velolake.operators.matching import greedy_matching
from velolake.operators.proximity import (
    nearest_neighbours,
    join_within_distance,
    with_spatial_components,
    with_spatial_partitions,
)
from velolake.operators.sequences import (
    find_change_points,
    exact_medians,
    allocate_amounts,
)
from velolake.operators.vectors import IndexConfig, find_nearest_vectors

POINTS_SCHEMA = "name int, latitude double, longitude double"


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def places(dice):
    """Generate points across a town, plus spatial edge cases.

    These cover duplicate coordinates, a dense cluster, the antimeridian, a pole and outliers.
    """

    def sample_coordinates(
        count: int, latitude: float, longitude: float, degrees: float
    ) -> list[tuple]:
        return [
            (
                min(latitude + dice.uniform(-degrees, degrees), 90.0),
                (longitude + dice.uniform(-degrees, degrees) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    positions = (
        sample_coordinates(150, 47.2, 0, 0.02)
        + sample_coordinates(120, 47.2, 0, 0)
        + sample_coordinates(40, 47.21, 0, 2e-5)
    )
    positions += sample_coordinates(30, -16, 180, 0.005) + sample_coordinates(
        8, 0, 0, 80
    )
    positions += [
        (dice.uniform(89.995, 90), dice.uniform(-180, 180)) for _ in range(20)
    ]
    dice.shuffle(positions)
    return [(point_id, *position) for point_id, position in enumerate(positions)]


def pairwise_distances(points: list[tuple]) -> np.ndarray:
    positions = np.array(points)[:, 1:]
    return distance_matrix(positions, positions)


@pytest.mark.parametrize(
    ("metres", "shard_points"), [(0, 1_000), (400, 1_000), (400, 25)]
)
def test_join_within_distance_returns_each_pair_once(
    spark, places, metres, shard_points
):
    points_df = spark.createDataFrame(places, POINTS_SCHEMA)
    distances = pairwise_distances(places)
    expected = [
        (*pair, distances[tuple(pair)]) for pair in np.argwhere(distances <= metres)
    ]
    pairs_df = join_within_distance(
        points_df, points_df, metres, shard_points=shard_points
    )
    assert collect_sorted_rows(pairs_df, "name", "near_name", "distance_m") == expected


@pytest.mark.parametrize("scouts", [1, 8])
def test_spatial_components_are_exact_regardless_of_probe_count(spark, places, scouts):
    sites = list(
        {
            tuple(position): (point_id, *position) for point_id, *position in places
        }.values()
    )
    reachable = pairwise_distances(sites) <= 300
    for _ in range(8):
        reachable = reachable @ reachable
    labelled_df = with_spatial_components(
        spark.createDataFrame(sites, POINTS_SCHEMA), 300, scouts
    )
    components = dict(collect_sorted_rows(labelled_df, "name", "component"))
    labels = np.array([components[point_id] for point_id, *_ in sites])
    assert ((labels[:, None] == labels) == reachable).all()


@pytest.mark.parametrize("size", [1, 4, None])
def test_nearest_neighbours_are_exact_at_any_distance(spark, places, size):
    expected = []
    for point_id, row in enumerate(pairwise_distances(places[:size])):
        closest = sorted(
            (metres, other_id)
            for other_id, metres in enumerate(row)
            if other_id != point_id
        )[:5]
        expected += [
            (point_id, rank, *pair[::-1]) for rank, pair in enumerate(closest, 1)
        ]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(places[:size], POINTS_SCHEMA), "name", 5
    )
    assert collect_sorted_rows(neighbours_df) == expected


def test_spatial_partition_size_is_bounded_with_duplicate_coordinates(spark, places):
    for layout in range(2):
        rows = with_spatial_partitions(
            spark.createDataFrame(places, POINTS_SCHEMA), 20, 8_192, layout
        ).collect()
        assert len(rows) == len(places)
        sizes = Counter(row.territory for row in rows)
        assert max(sizes.values()) <= 40 and len(sizes) < len(places) / 3


@pytest.mark.parametrize("chunk_edges", [40, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, dice, chunk_edges
):
    nodes = [dice.randrange(-(2**63), 2**63) for _ in range(900)]
    chain = nodes[:600]
    star = nodes[600:890]
    isolated = nodes[890:]
    node_pairs = [
        *zip(chain[:-1], chain[1:], strict=True),
        *((star[0], leaf) for leaf in star),
    ]
    edges = [(*pair, dice.randrange(50)) for pair in node_pairs]
    labelled_df = with_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges, "node bigint, near_node bigint, tile int"),
        ["tile"],
        chunk_edges,
    )
    groups = defaultdict(list)
    for node, component in collect_sorted_rows(labelled_df, "node", "component"):
        groups[component].append(node)
    expected = [sorted(chain), sorted(star), *([node] for node in isolated)]
    assert sorted(groups.values()) == sorted(expected)


def test_greedy_matching_equals_sequential_result_across_tiles(spark, dice):
    edges = [
        (group_id, dice.randrange(6), left, right, left)
        for group_id, left, right in product(range(3), range(40), range(40))
        if dice.random() < 0.15
    ]
    expected, matched = [], set()
    for group_id, cost, left, right, _ in sorted(edges):
        endpoints = {(group_id, "left", left), (group_id, "right", right)}
        if not endpoints & matched:
            matched |= endpoints
            expected.append((group_id, cost, left, right))
    edges_df = spark.createDataFrame(
        edges, "market int, cost int, left int, right int, tile int"
    )
    assert (
        collect_sorted_rows(
            greedy_matching(edges_df, "market", "left", "right", "cost", ["tile"])
        )
        == expected
    )


def test_change_points_are_linked_across_hour_boundaries(spark, dice):
    rows, expected = [], []
    for key, choices in {
        "flapping": "ab",
        "steady": "a" * 30 + "b",
        "constant": "a",
    }.items():
        history = [
            (at(tick / 8), dice.choice(choices))
            for tick in range(400)
            if tick % 37 < 30
        ]
        rows += [(key, *entry) for entry in history]
        run_starts = [
            next(run) for _, run in groupby(history, key=lambda entry: entry[1])
        ]
        padded = [(None, None), *run_starts, (None, None)]
        expected += [
            (key, *padded[index], index, *padded[index - 1][::-1], padded[index + 1][0])
            for index in range(1, len(run_starts) + 1)
        ]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, value string")
    assert collect_sorted_rows(
        find_change_points(df, ["key"], "time", "value")
    ) == sorted(expected)


def test_exact_medians(spark, dice):
    groups = {
        size: [dice.randrange(-20, 20) / 4 for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_allocate_amounts_meets_demand_within_supply_using_few_pairs(spark, dice):
    orders = [
        (order_id % 2, order_id, dice.choice([1, 7, 256, 900]))
        for order_id in range(200)
    ]
    stocks = [
        (stock_id % 2, stock_id, dice.choice([3, 256, 2_000]))
        for stock_id in range(200)
    ]
    allocations = allocate_amounts(
        spark.createDataFrame(orders, "key int, order int, units bigint"),
        spark.createDataFrame(stocks, "key int, stock int, units bigint"),
        ["key"],
        "units",
    ).toPandas()
    assert allocations.groupby("order").units.sum().tolist() == [
        units for _, _, units in orders
    ]
    allocated_by_stock = allocations.groupby("stock").units.sum()
    assert all(
        0 < units <= stocks[stock_id][2]
        for stock_id, units in allocated_by_stock.items()
    )
    assert (allocations.order % 2 == allocations.stock % 2).all() and len(
        allocations
    ) < 400


def test_asof_join_matches_latest_report_within_tolerance(spark, dice):
    tolerance = timedelta(hours=3)
    tick = timedelta(microseconds=1)
    report_times = sorted({at(dice.randrange(2_000) / 16) for _ in range(60)})
    offsets = (-tick, 0 * tick, tolerance / 2, tolerance, tolerance + tick)
    event_times = sorted(
        {report_ts + offset for report_ts in report_times for offset in offsets}
    )
    expected = [
        (
            event_ts,
            max(
                (ts for ts in report_times if event_ts - tolerance <= ts <= event_ts),
                default=None,
            ),
        )
        for event_ts in event_times
    ]
    events_df = spark.createDataFrame(
        [(ts,) for ts in event_times], "moment timestamp_ntz"
    )
    reports_df = spark.createDataFrame(
        [(ts,) for ts in report_times], "report timestamp_ntz"
    )
    assert (
        collect_sorted_rows(
            asof_join(events_df, reports_df, "moment", "report", tolerance)
        )
        == expected
    )


def make_vector_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "name int, curve array<double>"
    )


def test_find_nearest_vectors_widens_search_for_unclustered_data(spark):
    vectors = np.random.default_rng(1).random((3_000, 24))
    vectors[2_000:] = vectors[0]
    index_config = IndexConfig(file_size=24, top_size=200)
    actual = find_nearest_vectors(
        make_vector_df(spark, vectors), "name", "curve", 5, index_config
    ).toPandas()

    assert (
        len(actual)
        == len(actual.drop_duplicates(["name", "near_name"]))
        == 5 * len(vectors)
    )
    assert (actual.name != actual.near_name).all()
    true_distances = np.linalg.norm(
        vectors[actual.name] - vectors[actual.near_name], axis=1
    )
    assert np.allclose(actual.distance, true_distances)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert (true_distances <= kth_distances[actual.name])[
        actual.name < 2_000
    ].mean() >= 0.95


def test_k_means_assigns_distant_outliers_to_separate_cluster(spark):
    centroids = np.repeat(
        [[0, 0], [3, 0], [0, 3], [400, 400]], [2_000, 1_500, 500, 2], axis=0
    )
    vectors = centroids + np.random.default_rng(1).normal(0, 0.2, centroids.shape)
    members_df, clusters_df = k_means(
        make_vector_df(spark, vectors).repartition(5), "name", "curve", 4
    )
    assert collect_sorted_rows(clusters_df, "cluster_id", "size") == [
        (0, 2_000),
        (1, 1_500),
        (2, 500),
        (3, 2),
    ]
    expected = np.linalg.norm(vectors[0] - vectors[:2_000].mean(axis=0))
    assert members_df.where("name = 0").first().distance == pytest.approx(expected)


def test_k_means_caps_cluster_count_at_distinct_vector_count(spark):
    vectors = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]])
    members_df, _ = k_means(make_vector_df(spark, vectors), "name", "curve", 4)
    assert collect_sorted_rows(members_df) == [(0, 0, 0.0), (1, 1, 0.0), (2, 0, 0.0)]


def test_three_level_index_has_high_recall(spark):
    points = np.random.default_rng(11).normal(size=(3_000, 4))
    index_config = IndexConfig(file_size=8, top_size=100)
    actual = find_nearest_vectors(
        make_vector_df(spark, points), "name", "curve", 5, index_config
    ).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    assert len(actual) == 5 * len(points)
    assert (actual.distance <= kth_distances[actual.name] + 1e-9).mean() >= 0.95
