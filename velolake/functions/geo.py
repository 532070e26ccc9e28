"""Positions, distances and map grids on a spherical Earth."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    coalesce,
    cos,
    floor,
    least,
    lit,
    radians,
    signum,
    sin,
    sqrt,
    tan,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return false for null or out-of-range coordinates, and for (0, 0), which means no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle (haversine) distance, rounded to the nearest metre."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return floor(2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0)))) + 0.5)


def distance_matrix(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise ``distance_m`` for two (latitude, longitude) arrays, for use in a task."""
    origin_coords = origins[:, None, :]
    target_coords = targets[None, :, :]
    sin_half_dlat, sin_half_dlon = np.moveaxis(
        np.sin(np.radians(target_coords - origin_coords) / 2), 2, 0
    )
    cos_product = np.cos(np.radians(origin_coords[..., 0])) * np.cos(
        np.radians(target_coords[..., 0])
    )
    half_angle = np.arcsin(
        np.sqrt(np.minimum(sin_half_dlat**2 + cos_product * sin_half_dlon**2, 1.0))
    )
    return np.floor(2 * EARTH_RADIUS_M * half_angle + 0.5).astype(np.int64)


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to 3D Cartesian metres, offset by the Earth's radius so values are non-negative.

    Grids in this space need no special case for the poles or the antimeridian.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return tuple((component + 1) * EARTH_RADIUS_M for component in unit_vector)


def map_cell(degrees: Column, cell_degrees: float = 0.01) -> Column:
    """Return the grid cell index along one axis, or null if ``degrees`` is not finite.

    Rounding to integer microdegrees keeps 0.29 in cell 29, whereas ``0.29 / 0.01`` floors to 28.
    """
    microdegrees = signum(degrees) * floor(F.abs(degrees) * 1_000_000 + 0.5)
    return when(
        F.abs(degrees) < math.inf, floor(microdegrees / round(cell_degrees * 1_000_000))
    )


def partition_tile(
    latitude: Column, longitude: Column, degrees: float
) -> dict[str, Column]:
    """Return non-negative ``tile_x`` and ``tile_y`` partition keys that co-locate nearby rows."""
    return {
        "tile_x": floor((longitude + 180) / degrees + 0.5),
        "tile_y": floor((latitude + 90) / degrees + 0.5),
    }


def mercator_tile(latitude: Column, longitude: Column, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile at ``zoom``."""
    tiles_per_axis = 2**zoom
    normalized_x = (longitude + 180) / 360
    normalized_y = (1 - asinh(tan(radians(latitude))) / math.pi) / 2
    return {
        "tile_x": least(floor(normalized_x * tiles_per_axis), lit(tiles_per_axis - 1)),
        "tile_y": floor(normalized_y * tiles_per_axis),
    }
