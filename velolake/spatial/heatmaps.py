"""Turnover and occupancy heatmaps.

Metrics are pre-aggregated by station before spatial binning, so even a dense cell receives only
one row per station.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    call_function,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    pmod,
    radians,
    sequence,
    try_divide,
    when,
)

from velolake.functions.aggregates import total
from velolake.functions.geo import EARTH_RADIUS_M, distance_m, map_cell, mercator_tile
from velolake.functions.times import local_time
from velolake.operators.proximity import SITE
from velolake.plans.hourly import flow_hours, with_flow

MERCATOR_LATITUDE_LIMIT = 85


def turnover_by_cell(
    hours: DataFrame,
    dim_station: DataFrame,
    cell_degrees: float = 0.01,
    zone: str | None = None,
) -> DataFrame:
    """Aggregate utilization and turnover by grid cell and hour of day in ``zone`` (default UTC).

    Stations without coordinates are kept, with null cell keys.
    """
    local_ts = local_time(col("join_hour"), zone) if zone else col("join_hour")
    station_totals_df = (
        with_flow(hours)
        .groupBy("station_id", hour(local_ts).alias("hour_of_day"))
        .agg(
            count("*").alias("station_hours"),
            F.sum("utilization_pct").alias("utilization"),
            count("turnover").alias("flow_hours"),
            total("net_change").alias("net_change"),
            total("turnover").alias("turnover"),
        )
    )
    dock_hours = F.sum(col("flow_hours") * col("total_docks"))
    return (
        station_totals_df.join(dim_station, "station_id")
        .groupBy(
            map_cell(col("latitude"), cell_degrees).alias("lat_cell"),
            map_cell(col("longitude"), cell_degrees).alias("lon_cell"),
            "hour_of_day",
        )
        .agg(
            count("*").alias("stations"),
            F.sum("station_hours").alias("station_hours"),
            (F.sum("utilization") / F.sum("station_hours")).alias(
                "avg_utilization_pct"
            ),
            F.sum("net_change").alias("net_change"),
            F.sum("turnover").alias("turnover"),
            try_divide(F.sum("turnover"), dock_hours).alias("turnover_rate"),
        )
    )


def build_tile_pyramid(
    hours: DataFrame, positions_df: DataFrame, zoom_levels: range = range(10, 17)
) -> DataFrame:
    """Aggregate turnover and occupancy by Web Mercator tile, rolling up from the highest zoom."""
    max_zoom = max(zoom_levels)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("stations", "station_hours", "turnover", "bikes", "docks")
    ]
    station_totals_df = (
        with_flow(hours)
        .groupBy("station_id")
        .agg(
            lit(1).alias("stations"),
            count("*").alias("station_hours"),
            total("turnover").alias("turnover"),
            F.sum("nb_bikes").alias("bikes"),
            F.sum("nb_docks").alias("docks"),
        )
    )
    in_bounds_df = positions_df.filter(F.abs("latitude") <= MERCATOR_LATITUDE_LIMIT)
    ancestor_tile = {
        axis: call_function("shiftright", col(axis), max_zoom - col("zoom"))
        for axis in ("tile_x", "tile_y")
    }
    return (
        station_totals_df.join(in_bounds_df, "station_id")
        .withColumns(mercator_tile(col("latitude"), col("longitude"), max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(*sum_exprs)
        .withColumn("zoom", explode(lit(list(zoom_levels))))
        .withColumns(ancestor_tile)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(*sum_exprs)
        .withColumn("occupancy", try_divide("bikes", "docks"))
        .drop("bikes", "docks")
    )


def compute_turnover_surface(
    hours: DataFrame,
    positions_df: DataFrame,
    step_degrees: float = 0.002,
    radius_m: int = 500,
) -> DataFrame:
    """Smooth mean hourly turnover with a quartic kernel over a grid spaced ``step_degrees`` apart.

    Each site is exploded to the grid points within its radius, avoiding a spatial join. Longitudes
    wrap at the antimeridian, so sites on either side contribute to the same points.
    """
    sites_df = (
        flow_hours(hours)
        .groupBy("station_id")
        .agg(avg("turnover").alias("weight"))
        .join(positions_df, "station_id")
        .groupBy(*SITE)
        .agg(count("*").alias("stations"), F.sum("weight").alias("weight"))
    )
    kernel = (1 - (col("distance_m") / radius_m) ** 2) ** 2
    return (
        _with_grid_points(sites_df, step_degrees, radius_m)
        .groupBy("lat_index", "lon_index")
        .agg(
            F.sum("stations").alias("stations"),
            F.sum(col("weight") * kernel).alias("intensity"),
        )
    )


def _with_grid_points(
    sites_df: DataFrame, step_degrees: float, radius_m: int
) -> DataFrame:
    """Explode each site to the grid points less than ``radius_m`` away, adding ``distance_m``."""

    def build_index_range(low: Column, high: Column) -> Column:
        return sequence(floor(low / step_degrees), floor(high / step_degrees))

    latitude, longitude = map(col, SITE)
    angular_radius = radius_m / EARTH_RADIUS_M
    max_lon_index = round(180 / step_degrees)
    min_lat = greatest(latitude - math.degrees(angular_radius), lit(-90.0))
    max_lat = least(latitude + math.degrees(angular_radius), lit(90.0))

    sin_lon_delta = math.sin(angular_radius) / cos(radians(latitude))
    lon_delta = degrees(asin(sin_lon_delta))
    site_lon_index = floor(longitude / step_degrees)
    polar_lon_indices = sequence(site_lon_index + 1, site_lon_index + 2 * max_lon_index)
    lon_indices = when(
        sin_lon_delta < 1,
        build_index_range(longitude - lon_delta, longitude + lon_delta),
    )

    lat_index = col("lat_index")
    lon_index = col("lon_index")
    distance = distance_m(
        latitude, longitude, lat_index * step_degrees, lon_index * step_degrees
    )
    return (
        sites_df.withColumn(
            "lon_index", explode(lon_indices.otherwise(polar_lon_indices))
        )
        .withColumn(
            "lon_index",
            max_lon_index - pmod(max_lon_index - lon_index, lit(2 * max_lon_index)),
        )
        .withColumn("lat_index", explode(build_index_range(min_lat, max_lat)))
        .withColumn("distance_m", distance)
        .filter(col("distance_m") < radius_m)
    )
