"""Depot assignment for stations and nightly truck round trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from velolake.functions.geo import distance_m
from velolake.operators.latest import top_per_key
from velolake.operators.proximity import NEAR_SITE, SITE, with_nearest
from velolake.plans.hourly import filter_valid_positions

_ROUTE_KEYS = ["service_date", "route_id"]


def assign_home_depots(positions: DataFrame, depots: DataFrame) -> DataFrame:
    """Assign each station its nearest depot at any distance, breaking ties by smallest id.

    Depots with invalid positions are ignored. If none remain, the depot and distance are null.
    """
    nearest = with_nearest(positions, filter_valid_positions(depots), "depot_id")
    return nearest.select(
        "station_id", col("near_depot_id").alias("depot_id"), "distance_m"
    )


def build_round_trips(stops: DataFrame, depots: DataFrame) -> DataFrame:
    """Return one row per ``plan_routes`` route with its depot, bike loads and distances in metres.

    The candidates are the home depots of the route's stations. The one that minimizes the outbound
    plus return distance is chosen, with ties broken by smallest id. Stop order is preserved. If no
    depot has a valid position, the depot and the distances that depend on it are null.
    """
    stop = struct(*SITE, "load_before", "load_after")
    routes = (
        with_nearest(stops, filter_valid_positions(depots), "depot_id")
        .groupBy(*_ROUTE_KEYS, "route_m")
        .agg(
            count("*").alias("stops"),
            min_by(stop, "stop_number").alias("first"),
            max_by(stop, "stop_number").alias("last"),
            collect_set(struct("near_depot_id", *NEAR_SITE)).alias("homes"),
        )
    )

    def depot_distance(stop_col: str) -> Column:
        distance = distance_m(
            *map(col, NEAR_SITE), *(col(stop_col)[axis] for axis in SITE)
        )
        return when(col("near_depot_id").isNotNull(), distance)

    trips = routes.select("*", inline("homes")).select(
        *_ROUTE_KEYS,
        col("near_depot_id").alias("depot_id"),
        "stops",
        col("first.load_before").alias("bikes_out"),
        col("last.load_after").alias("bikes_back"),
        depot_distance("first").alias("out_m"),
        "route_m",
        depot_distance("last").alias("back_m"),
    )
    candidates = trips.withColumn(
        "trip_m", col("out_m") + col("route_m") + col("back_m")
    )
    return top_per_key(
        candidates, _ROUTE_KEYS, ["trip_m", "depot_id"], 1, "place"
    ).drop("place")
