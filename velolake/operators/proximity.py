"""Spatial joins implemented as equi-joins on the cells of a 3D Cartesian grid.

Points are rows with a valid ``latitude`` and ``longitude``. A *site* is one distinct position.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from velolake.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    distance_m,
    partition_tile,
)
from velolake.operators.components import with_components, with_node_ids
from velolake.operators.joins import lookup_join, prefix_columns, salted_join
from velolake.operators.latest import top_per_key
from velolake.session import materialize

SITE = ("latitude", "longitude")
NEAR_SITE = ("near_latitude", "near_longitude")
POINTS_PER_SHARD = 256
PROBES_PER_CLIQUE = 8
TILE_DEGREES = 0.1
RADIUS_GROWTH_FACTOR = 4

# Odd, so that grids shifted by this fraction of the largest cell are staggered at every cell size.
NUM_GRID_LAYOUTS = 5

# Cell edge lengths in metres. The largest spans the globe; the smallest needs 21 bits per axis.
_CELL_SIZES_M = [2**power for power in range(3, 25)]
_AXES = ("_x", "_y", "_z")
# Distances are compared after rounding to metres, so the search radius is padded slightly.
_TOLERANCE_M = 1.01


def join_within_distance(
    points: DataFrame,
    targets: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    shard_points: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Join each point to every target within ``radius_m`` that matches on the ``on`` columns.

    Prefixes target columns with ``near_`` and adds ``distance_m``. Deduplicate both sides by site
    first, since rows that share a position are all paired with each other. Cells with more than
    ``shard_points`` targets are salted across several tasks.
    """
    cell_size = max(2 * (radius_m + _TOLERANCE_M), _CELL_SIZES_M[0])
    # A sphere no wider than a cell lies within the 2 x 2 x 2 cells nearest to its centre.
    base_cell = _pack_cell_id(*(floor(col(axis) / cell_size - 0.5) for axis in _AXES))
    cell_offsets = [_pack_cell_id(*corner) for corner in product((0, 1), repeat=3)]
    probes = (
        _with_cartesian_coordinates(points)
        .withColumn("_lowest", base_cell)
        .withColumn("_step", explode(lit(cell_offsets)))
        .select(*points.columns, (col("_lowest") + col("_step")).alias("_cube"))
    )
    indexed = _with_cartesian_coordinates(targets).select(
        *targets.columns, _cell_id(lit(cell_size)).alias("_cube")
    )
    join_keys = ["_cube", *on]
    pairs = salted_join(
        probes,
        prefix_columns(indexed, "near_", keep=join_keys),
        join_keys,
        shard_points,
    )
    # Prefiltering on latitude removes half of the candidates without any trigonometry.
    latitude_diff = F.abs(col("latitude") - col("near_latitude"))
    candidates = pairs.filter(
        latitude_diff <= math.degrees((radius_m + _TOLERANCE_M) / EARTH_RADIUS_M)
    )
    return _with_distance(candidates.drop("_cube")).filter(
        col("distance_m") <= radius_m
    )


def grid_cell_id(cell_size_m: float, shift_m: float = 0) -> Column:
    """Return a point's cell id in a grid shifted by ``shift_m`` along all three axes."""
    if cell_size_m < _CELL_SIZES_M[0]:
        raise ValueError(
            f"A side of {cell_size_m:.1f} metres is too short for the finest grid"
        )
    return _pack_cell_id(
        *(
            floor((axis + shift_m) / cell_size_m)
            for axis in to_cartesian(*map(col, SITE))
        )
    )


def clique_id(radius_m: int) -> Column:
    """Return a point's cell id in a grid where points sharing a cell are within ``radius_m``."""
    return grid_cell_id((radius_m - _TOLERANCE_M) / math.sqrt(3))


def with_spatial_components(
    sites: DataFrame, radius_m: int, num_probes: int = PROBES_PER_CLIQUE
) -> DataFrame:
    """Add ``component``, the connected component id when sites within ``radius_m`` are linked.

    A cell whose diagonal is within the radius is a clique, so its sites need no pairwise comparison.
    Sampling ``num_probes`` sites per clique finds nearly all edges between cliques. The remaining
    sites are compared only where a dense clique lies near one in another component, which keeps
    the cost linear in dense districts.
    """
    members = materialize(sites.withColumn("clique", clique_id(radius_m)))
    tile_cols = partition_tile(*map(col, SITE), TILE_DEGREES)

    points = members.select("clique", *SITE)
    probes = with_node_ids(
        top_per_key(points, ["clique"], [xxhash64(*SITE)], num_probes, "_turn")
    )
    probe_edges = (
        join_within_distance(probes, probes, radius_m)
        .filter("node < near_node")
        .withColumns(tile_cols)
    )
    probe_components = with_components(probes, probe_edges, list(tile_cols))
    cliques = probe_components.filter("_turn = 1")

    is_dense = col("_turn") == num_probes
    if not probes.filter(is_dense).isEmpty():
        cliques = materialize(cliques)
        missing = _find_missing_edges(
            points, probe_components.filter(is_dense), cliques, radius_m
        ).withColumns(tile_cols)
        edges = missing.selectExpr(
            "component AS node", "near_component AS near_node", *tile_cols
        )
        nodes = cliques.selectExpr("clique", "component AS node")
        cliques = with_components(nodes, edges.distinct(), list(tile_cols))
    return lookup_join(members, cliques.select("clique", "component"), "clique").drop(
        "clique"
    )


def nearest_neighbours(points: DataFrame, id_col: str, k: int) -> DataFrame:
    """Find each point's exact ``k`` nearest neighbours, breaking ties by the unique ``id_col``.

    There is no distance limit: a site's search radius comes from the smallest enclosing cell with
    enough points. Few sites in one area can need a large radius, or they would be each other's
    neighbours, so the number of pairs stays linear for both dense centres and isolated outliers.
    """
    points = materialize(points.select(id_col, *SITE))
    cell_size = col("_side")

    # Only the first k + 1 points at a site, ordered by id, can be neighbours of any point.
    point_cells = (
        _with_cartesian_coordinates(top_per_key(points, SITE, [id_col], k + 1, "_turn"))
        .withColumn("_side", explode(lit(_CELL_SIZES_M)))
        .withColumn("_cube", _cell_id(cell_size))
    )
    bounding_boxes = (
        point_cells.groupBy("_cube", "_side")
        .agg(
            count("*").alias("_points"),
            *(F.min(axis).alias(f"{axis}_min") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in _AXES),
        )
        .filter((col("_points") > k) | (cell_size == _CELL_SIZES_M[-1]))
    )
    max_distance_sq = sum(
        greatest(col(axis) - col(f"{axis}_min"), col(f"{axis}_max") - col(axis)) ** 2
        for axis in _AXES
    )
    radius = col("_reach")
    probe_cell_size = greatest(
        F.pow(2, ceil(log2(radius))).cast("int"), lit(_CELL_SIZES_M[0])
    )
    probes = (
        lookup_join(point_cells.filter("_turn = 1"), bounding_boxes, ["_cube", "_side"])
        .groupBy(*SITE, *_AXES)
        .agg((sqrt(F.min(max_distance_sq)) + _TOLERANCE_M).alias("_reach"))
        .withColumn("_side", least(probe_cell_size, lit(_CELL_SIZES_M[-1])))
    )
    for axis in _AXES:
        first = floor((col(axis) - radius) / cell_size)
        last = floor((col(axis) + radius) / cell_size)
        probes = probes.withColumn(f"{axis}_index", explode(sequence(first, last)))
    probes = probes.withColumn(
        "_cube", _pack_cell_id(*(col(f"{axis}_index") for axis in _AXES))
    )

    chord_sq = sum((col(axis) - col(f"near_{axis}")) ** 2 for axis in _AXES)
    targets = prefix_columns(point_cells, "near_", keep=["_cube", "_side"])
    candidates = _with_distance(
        probes.join(targets, ["_cube", "_side"]).filter(chord_sq <= radius**2)
    )
    sort_cols = ["distance_m", f"near_{id_col}"]
    site_neighbours = top_per_key(
        candidates.select(*SITE, *sort_cols), SITE, sort_cols, k + 1, "place"
    )
    point_neighbours = lookup_join(points, site_neighbours, SITE).filter(
        col(id_col) != col(f"near_{id_col}")
    )
    ranked = top_per_key(point_neighbours, [id_col], sort_cols, k, "place")
    return ranked.select(id_col, "place", f"near_{id_col}", "distance_m")


def with_nearest(
    points: DataFrame, targets: DataFrame, id_col: str, initial_radius_m: int = 2_000
) -> DataFrame:
    """Add each point's exact nearest target at any distance, breaking ties by lowest ``id_col``.

    The target's id and position are prefixed with ``near_``. These columns and ``distance_m`` are
    null if ``targets`` is empty. Each iteration increases the radius for the sites that are still
    unmatched, and candidate pairs are aggregated map-side.
    """
    points = materialize(points)
    target_sites = materialize(targets.groupBy(*SITE).agg(F.min(id_col).alias(id_col)))
    nearest = F.min(struct("distance_m", f"near_{id_col}", *NEAR_SITE)).alias("nearest")
    max_radius_m = (
        0 if target_sites.isEmpty() else math.pi * EARTH_RADIUS_M + _TOLERANCE_M
    )
    unmatched = points.select(*SITE).distinct()
    matches = []
    radius_m = initial_radius_m
    while True:
        closest = (
            join_within_distance(unmatched, target_sites, radius_m)
            .groupBy(*SITE)
            .agg(nearest)
        )
        matches.append(materialize(closest.select(*SITE, "nearest.*")))
        unmatched = materialize(unmatched.join(matches[-1], list(SITE), "left_anti"))
        if radius_m >= max_radius_m or unmatched.isEmpty():
            return lookup_join(
                points, reduce(DataFrame.unionByName, matches), SITE, "left"
            )
        radius_m = max(radius_m, 1) * RADIUS_GROWTH_FACTOR


def with_spatial_partitions(
    points: DataFrame,
    max_points: int,
    max_cell_size_m: int,
    layout: int = 0,
    on: Sequence[str] = (),
) -> DataFrame:
    """Add ``territory``, the id of a spatial partition small enough to optimize in one task.

    A partition is the largest cell, up to ``max_cell_size_m``, with at most ``max_points`` points
    per ``on`` group. Oversized cells in the finest grid are split by hash. Successive ``layout``
    values shift the boundaries, so a later pass can group points that an earlier one separated.
    """
    cell_sizes = [
        cell_size for cell_size in _CELL_SIZES_M if cell_size <= max_cell_size_m
    ]
    cell_size = col("_side")
    shift = layout % NUM_GRID_LAYOUTS * cell_sizes[-1] / NUM_GRID_LAYOUTS
    cell_keys = ["_cube", "_side", *on]
    point_cells = (
        _with_cartesian_coordinates(points)
        .withColumn("_side", explode(lit(cell_sizes)))
        .withColumns(
            {
                "_cube": _cell_id(cell_size, shift),
                "_parent": _cell_id(2 * cell_size, shift),
            }
        )
    )
    dense_cells = materialize(
        point_cells.groupBy(cell_keys)
        .agg(ceil(count("*") / max_points).alias("_shares"))
        .filter("_shares > 1")
    )
    parents = dense_cells.selectExpr(
        "_cube AS _parent", "_side DIV 2 AS _side", *on, "true AS _cut"
    )
    partition_id = xxhash64(
        *cell_keys, pmod(xxhash64(lit(layout), *points.columns), "_shares")
    )
    return (
        lookup_join(
            lookup_join(point_cells, dense_cells, cell_keys, "left"),
            parents,
            ["_parent", "_side", *on],
            "left",
        )
        .filter(col("_cut") | (cell_size == cell_sizes[-1]))
        .filter(col("_shares").isNull() | (cell_size == cell_sizes[0]))
        .select(*points.columns, partition_id.alias("territory"))
    )


def _find_missing_edges(
    points: DataFrame, dense_cliques: DataFrame, cliques: DataFrame, radius_m: int
) -> DataFrame:
    """Find edges from points in ``dense_cliques`` to points in other components."""
    clique_pairs = (
        join_within_distance(dense_cliques, cliques, 3 * radius_m)
        .filter("component != near_component")
        .select("clique", "near_clique", "component", "near_component")
    )
    sources = lookup_join(points, clique_pairs, "clique")
    targets = prefix_columns(points, "near_")
    pairs = salted_join(sources, targets, ["near_clique"], POINTS_PER_SHARD)
    return _with_distance(pairs).filter(col("distance_m") <= radius_m)


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        dict(zip(_AXES, to_cartesian(*map(col, SITE)), strict=True))
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("distance_m", distance_m(*map(col, SITE + NEAR_SITE)))


def _cell_id(cell_size: Column, shift: float = 0) -> Column:
    return _pack_cell_id(*(floor((col(axis) + shift) / cell_size) for axis in _AXES))


def _pack_cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * 2**21 + y) * 2**21 + z
