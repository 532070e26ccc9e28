"""Test home depot assignment and round trips against hand-computed cases and brute force."""

import numpy as np

from tests.support import tables
from tests.support.compare import ask, collect_sorted_rows
from tests.support.tables import make_depot, make_reading
from velolake.functions.geo import distance_matrix
from velolake.rebalancing import queries

# A full and an empty station at the same longitude; 0.01 degrees of latitude is 1,112 metres.
STATIONS = [
    make_reading("A", 1, 10, 10, latitude=47.20),
    make_reading("B", 1, 0, 16, latitude=47.21),
]


def test_finds_nearest_valid_depot_at_any_distance(spark, tmp_path):
    readings = [
        *STATIONS,
        make_reading("far", 1, 5, latitude=-42.8),
        make_reading("C", 1, 5, latitude=None),
    ]
    depots = [
        make_depot(7, 47.19),
        make_depot(3, 47.19),
        make_depot(5, 47.22),
        make_depot(1, None),
        make_depot(2, 0.0, 0.0),
    ]
    folder = tables.write(tmp_path, station_readings=readings, depots=depots)
    home_depots_df = queries.station_home_depots(spark, folder)
    actual = collect_sorted_rows(home_depots_df, "station_id", "depot_id", "distance_m")
    assert actual == [("A", 3, 1_112), ("B", 5, 1_112), ("far", 3, 10_006_431)]


def test_truck_loads_route_shortfall_at_depot(spark, tmp_path):
    depots = [make_depot(1, 47.195), make_depot(2, 47.208)]
    folder = tables.write(tmp_path, station_readings=STATIONS, depots=depots)
    (trip,) = queries.truck_round_trips(spark, folder).collect()
    assert (trip.depot_id, trip.bikes_out, trip.bikes_back) == (2, 3, 0)
    assert (trip.out_m, trip.route_m, trip.back_m, trip.trip_m) == (
        890,
        1_112,
        222,
        2_224,
    )


def test_keeps_routes_when_no_depot_has_coordinates(spark, tmp_path):
    folder = tables.write(
        tmp_path, station_readings=STATIONS, depots=[make_depot(1, None)]
    )
    (trip,) = queries.truck_round_trips(spark, folder).collect()
    assert (trip.depot_id, trip.stops, trip.route_m, trip.trip_m) == (
        None,
        2,
        1_112,
        None,
    )


def test_depot_assignment_is_near_optimal(spark, sample_folder):
    coordinate_columns = ["latitude", "longitude"]
    depots_pdf = (
        ask(sample_folder, "SELECT * FROM depots")
        .set_index("depot_id")[coordinate_columns]
        .dropna()
    )
    stops_pdf = (
        queries.truck_routes(spark, sample_folder).toPandas().sort_values("stop_number")
    )
    routes = stops_pdf.groupby(["service_date", "route_id"])
    trips_pdf = (
        queries.truck_round_trips(spark, sample_folder)
        .toPandas()
        .sort_values(routes.keys)
    )
    assert trips_pdf.stops.tolist() == routes.size().tolist()

    endpoints = (routes.first(), routes.last())
    depot_distances = sum(
        distance_matrix(endpoint[coordinate_columns].to_numpy(), depots_pdf.to_numpy())
        for endpoint in endpoints
    )
    assigned_distances = depot_distances[
        np.arange(len(trips_pdf)), depots_pdf.index.get_indexer(trips_pdf.depot_id)
    ]
    assert (trips_pdf.out_m + trips_pdf.back_m).tolist() == assigned_distances.tolist()
    assert assigned_distances.sum() <= 1.02 * depot_distances.min(axis=1).sum()
