"""Spatial neighbourhood analysis of stations.

Distances are computed between sites (distinct coordinates), so co-located stations do not increase
the number of pairs in a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from velolake.functions.aggregates import total
from velolake.operators.joins import lookup_join
from velolake.operators.proximity import (
    SITE,
    nearest_neighbours,
    join_within_distance,
    with_spatial_components,
)
from velolake.session import materialize


def find_nearest_stations(positions: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` nearest neighbours of each station, with no distance limit."""
    neighbours = nearest_neighbours(positions, "station_id", count)
    return neighbours.withColumnRenamed("near_station_id", "neighbour_id")


def compute_starvation_scores(
    hours: DataFrame, positions: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Compute the Getis-Ord z-score of the empty rates within ``radius_m`` of each station.

    A high score indicates a whole neighbourhood that is often empty, rather than a single outlier.
    """
    empty_rates = materialize(
        hours.groupBy("station_id")
        .agg((count_if(col("nb_bikes") == 0) / F.count("*")).alias("empty_rate"))
        .join(positions, "station_id")
    )
    station_count, mean, stddev = empty_rates.agg(
        F.count("*"),
        avg("empty_rate"),
        when(F.min("empty_rate") < F.max("empty_rate"), stddev_pop("empty_rate")),
    ).first()

    sites = empty_rates.groupBy(*SITE).agg(
        F.count("*").alias("count"), F.sum("empty_rate").alias("sum")
    )
    neighbourhood_totals = (
        join_within_distance(sites.select(*SITE), sites, radius_m)
        .groupBy(*SITE)
        .agg(
            F.sum("near_count").alias("neighbourhood"),
            F.sum("near_sum").alias("rate_sum"),
        )
    )
    size = col("neighbourhood").cast("double")
    std_error = sqrt(
        try_divide(size * (station_count - size), lit(station_count - 1))
    ) * lit(stddev)
    z_score = try_divide(col("rate_sum") - size * lit(mean), std_error)
    return lookup_join(empty_rates, neighbourhood_totals, SITE).select(
        "station_id", "empty_rate", "neighbourhood", z_score.alias("z_score")
    )


def find_walkable_groups(stations: DataFrame, walk_m: int = 300) -> DataFrame:
    """Return each station's connected component and its size, linking stations within ``walk_m``."""
    stations = materialize(stations.select("station_id", *SITE, "nb_docks"))
    sites = stations.groupBy(*SITE).agg(
        F.min("station_id").alias("first_id"),
        F.count("*").alias("stations"),
        total("nb_docks").alias("docks"),
    )
    site_components = materialize(with_spatial_components(sites, walk_m))
    group_totals = site_components.groupBy("component").agg(
        F.min("first_id").alias("group_id"),
        F.sum("stations").alias("group_stations"),
        F.sum("docks").alias("group_docks"),
    )
    return lookup_join(
        stations, lookup_join(site_components, group_totals, "component"), SITE
    ).select("station_id", "group_id", "group_stations", "group_docks")
