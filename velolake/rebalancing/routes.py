"""Nightly truck routing: every station that ends a day empty or full is visited once."""

from dataclasses import dataclass
from itertools import accumulate, combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    floor,
    lag,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from velolake.functions.geo import distance_m, distance_matrix
from velolake.functions.stock import FULL
from velolake.functions.times import date_of
from velolake.operators.latest import latest_per_key
from velolake.operators.proximity import SITE, with_spatial_partitions
from velolake.session import materialize, repartition_and_group

ROUTES_PER_TASK = 300
MAX_TERRITORY_SIZE_M = 2**15


@dataclass(frozen=True)
class TruckSpec:
    """Capacity and route limits for one truck in one shift."""

    capacity: int = 40
    most_stops: int = 12
    longest_leg_m: int = 3_000

    def can_serve(self, load_deltas: list[int]) -> bool:
        """Return whether these ordered load changes are feasible for some starting load."""
        running_loads = list(accumulate(load_deltas, initial=0))
        return (
            len(load_deltas) <= self.most_stops
            and max(running_loads) - min(running_loads) <= self.capacity
        )


DEFAULT_TRUCK = TruckSpec()


def find_nightly_stops(
    hours: DataFrame, positions: DataFrame, truck: TruckSpec
) -> DataFrame:
    """Return stations last seen full or empty each day, with the bikes to load (+) or unload (-).

    A visit brings the station to half full, moving at most one truckload.
    """
    dated_hours = hours.withColumn("service_date", date_of(col("join_hour")))
    bikes = least(floor(col("nb_docks") / 2), lit(truck.capacity))
    load_delta = when(col("state") == FULL, bikes).otherwise(-bikes)
    return (
        latest_per_key(dated_hours, ["station_id", "service_date"], ["join_hour"])
        .filter("state IS NOT NULL AND nb_docks >= 2")
        .join(positions, "station_id")
        .select("service_date", "station_id", *SITE, load_delta.alias("loaded"))
    )


def plan_routes(
    hours: DataFrame,
    positions: DataFrame,
    truck: TruckSpec = DEFAULT_TRUCK,
    routes_per_task: int = ROUTES_PER_TASK,
) -> DataFrame:
    """Return one row per stop, numbered in driving order, with the truck's load and metres driven.

    A route's id is that of its first station. Each route starts with the minimum feasible load,
    and the load stays between 0 and the truck's capacity. Legs from and to a depot are excluded;
    ``depots.build_round_trips`` adds them.
    """
    routes = _merge_routes_by_territory(
        find_nightly_stops(hours, positions, truck), truck, routes_per_task
    )
    route_stops = routes.select(
        "service_date",
        col("stops")[0]["station_id"].alias("route_id"),
        posexplode("stops"),
    ).select("service_date", "route_id", (col("pos") + 1).alias("stop_number"), "col.*")

    route_window = Window.partitionBy("service_date", "route_id")
    running_window = route_window.orderBy("stop_number")
    load_delta = col("loaded")
    previous_position = (
        coalesce(lag(axis).over(running_window), axis) for axis in SITE
    )
    load_after = col("level") - least(F.min("level").over(route_window), lit(0))
    return route_stops.withColumns(
        {
            "level": F.sum(load_delta).over(running_window),
            "leg_m": distance_m(*previous_position, *map(col, SITE)),
        }
    ).select(
        "service_date",
        "route_id",
        "stop_number",
        "station_id",
        *SITE,
        when(load_delta > 0, "pick_up").otherwise("drop_off").alias("action"),
        F.abs(load_delta).alias("bikes"),
        (load_after - load_delta).alias("load_before"),
        load_after.alias("load_after"),
        "leg_m",
        F.sum("leg_m").over(route_window).alias("route_m"),
    )


def _merge_routes_by_territory(
    stops: DataFrame, truck: TruckSpec, routes_per_task: int
) -> DataFrame:
    """Iteratively merge single-stop routes within spatial partitions that shift on each pass.

    Routes below the stop limit enter the next pass, partitioned alternately by their first and
    last stop. Territories grow as the route count falls. Ends after two passes without a merge.
    """
    stop = struct("station_id", *SITE, "loaded")
    routes = materialize(stops.select("service_date", array(stop).alias("stops")))

    def merge_territory_routes(territory: pa.Table) -> pa.Table:
        input_routes = sorted(
            territory["stops"].to_pylist(), key=lambda route: route[0]["station_id"]
        )
        stop_rows = [row for route in input_routes for row in route]
        coords = np.array([[row[axis] for axis in SITE] for row in stop_rows])
        distances = distance_matrix(coords, coords)
        load_deltas = [row["loaded"] for row in stop_rows]
        indexed_routes = [
            list(range(*span))
            for span in pairwise(accumulate(map(len, input_routes), initial=0))
        ]
        merged_routes = [
            [
                stop_rows[index]
                for index in _optimize_two_opt(route, distances, load_deltas, truck)
            ]
            for route in _greedy_merge_routes(
                indexed_routes, distances, load_deltas, truck
            )
        ]
        dates = territory["service_date"][: len(merged_routes)]
        return pa.table(
            {
                "service_date": dates,
                "stops": pa.array(merged_routes, territory["stops"].type),
            }
        )

    date_keys = ["service_date"]
    below_stop_limit = size("stops") < truck.most_stops
    route_counts = []
    for iteration in count():
        endpoint = element_at("stops", -1 if iteration % 2 else 1)
        anchored = routes.filter(below_stop_limit).withColumns(
            {axis: endpoint[axis] for axis in SITE}
        )
        partitioned = with_spatial_partitions(
            anchored, routes_per_task, MAX_TERRITORY_SIZE_M, iteration, date_keys
        )
        merged = repartition_and_group(
            partitioned, *date_keys, "territory"
        ).applyInArrow(merge_territory_routes, routes.schema)
        routes = materialize(
            routes.filter(~below_stop_limit).union(merged).hint("rebalance")
        )
        route_counts.append(routes.count())
        if iteration >= 2 and route_counts[-1] == route_counts[-3]:
            return routes


def _greedy_merge_routes(
    routes: list[list[int]],
    distances: np.ndarray,
    load_deltas: list[int],
    truck: TruckSpec,
) -> list[list[int]]:
    """Merge ``routes`` at their endpoints, shortest legs first, where the result is feasible."""
    route_by_stop = [route for route in routes for _ in route]
    is_endpoint = np.array(
        [stop in (route[0], route[-1]) for stop, route in enumerate(route_by_stop)]
    )
    legs = np.argwhere(
        np.triu(
            (distances <= truck.longest_leg_m) & is_endpoint & is_endpoint[:, None], 1
        )
    )
    for from_stop, to_stop in legs[
        np.argsort(distances[tuple(legs.T)], kind="stable")
    ].tolist():
        first = route_by_stop[from_stop]
        second = route_by_stop[to_stop]
        are_endpoints = from_stop in (first[0], first[-1]) and to_stop in (
            second[0],
            second[-1],
        )
        if first is second or not are_endpoints:
            continue
        prefix = first if first[-1] == from_stop else first[::-1]
        merged = prefix + (second if second[0] == to_stop else second[::-1])
        if truck.can_serve([load_deltas[stop] for stop in merged]):
            for stop in merged:
                route_by_stop[stop] = merged
    return [route for stop, route in enumerate(route_by_stop) if route[0] == stop]


def _optimize_two_opt(
    route: list[int], distances: np.ndarray, load_deltas: list[int], truck: TruckSpec
) -> list[int]:
    """Reverse segments of a route (2-opt) until no feasible reversal shortens it."""
    while len(route) > 2:
        candidates = [route] + [
            route[:start] + route[start : end + 1][::-1] + route[end + 1 :]
            for start, end in combinations(range(len(route)), 2)
        ]
        stops = np.array(candidates)
        by_length = np.argsort(
            distances[stops[:, :-1], stops[:, 1:]].sum(axis=1), kind="stable"
        )
        best = next(
            index
            for index in by_length
            if truck.can_serve([load_deltas[i] for i in candidates[index]])
        )
        if best == 0:
            break
        route = candidates[best]
    return route
