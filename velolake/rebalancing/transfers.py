"""Plan bike transfers that bring stations toward half full at low transport cost.

This is a network-wide transportation problem, solved coarse to fine. Stations are first aggregated
into grid cells, which bounds the problem size per area regardless of density. The cell-level problem
is solved at the full transfer range, and its flows are allocated to stations and then refined.

A plan is a table of shipments (``lots``), each a transfer between two stations or a station's
remaining surplus or deficit. Any group of shipments can be reoptimized exactly and independently,
which never increases the cost. Each pass partitions them differently.
"""

from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    degrees,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    radians,
    sin,
    when,
)

from velolake.functions.aggregates import total
from velolake.functions.geo import distance_m, distance_matrix
from velolake.operators.joins import prefix_columns
from velolake.operators.proximity import SITE, grid_cell_id, with_spatial_partitions
from velolake.operators.sequences import allocate_amounts
from velolake.session import materialize, repartition_and_group

SHIPMENTS_PER_TASK = 500

# With four staggered grids of cubes 4 * reach_m wide, every transfer lies inside some cube.
_NUM_GRIDS = 4
_CELLS_PER_REACH = 4

# Successive passes partition shipments by their midpoint, origin and destination.
_ANCHOR_FRACTIONS = (0.5, 0.0, 1.0)

_FROM, _TO = (
    [f"{end}_{name}" for name in ("station_id", *SITE)] for end in ("from", "to")
)
_SHIPMENT_COLUMNS = [*_FROM, *_TO, "bikes"]


def plan_transfers(
    stations: DataFrame,
    reach_m: int = 2_000,
    shortfall_cost: int = 2_500,
    min_improvement: float = 0.02,
) -> DataFrame:
    """Plan transfers of at most ``reach_m`` from stations above half full to stations below it.

    A plan's cost is its bike-metres plus ``shortfall_cost`` per bike of unmet demand. Refinement
    stops when three passes together reduce the cost by at most the fraction ``min_improvement``.
    """
    surplus = col("nb_bikes") - floor(col("nb_docks") / 2)
    unbalanced = materialize(
        stations.where(
            (col("nb_docks") > 0) & (col("nb_bikes") >= 0) & (surplus != 0)
        ).select(
            "station_id",
            *SITE,
            grid_cell_id(reach_m / _CELLS_PER_REACH).cast("string").alias("cell"),
            (surplus > 0).alias("gives"),
            F.abs(surplus).alias("bikes"),
        )
    )
    reoptimize = partial(
        _reoptimize_shipments, reach_m=reach_m, shortfall_cost=shortfall_cost
    )

    supply, demand = _split_supply_demand(_aggregate_by_cell(unbalanced))
    lots = supply.unionByName(demand, allowMissingColumns=True)
    for grid in range(_NUM_GRIDS):
        territory = grid_cell_id(_NUM_GRIDS * reach_m, shift_m=grid * reach_m)
        lots = reoptimize(
            _with_anchor_position(lots, _ANCHOR_FRACTIONS[0]).withColumn(
                "territory", territory
            )
        )
    lots = materialize(_allocate_to_stations(materialize(lots), unbalanced))

    unit_cost = coalesce(
        _shipment_distance(), when(isnull("from_station_id"), shortfall_cost)
    )
    costs = []
    for iteration in count():
        anchored = _with_anchor_position(
            lots, _ANCHOR_FRACTIONS[iteration % len(_ANCHOR_FRACTIONS)]
        )
        lots = materialize(
            reoptimize(
                with_spatial_partitions(
                    anchored, SHIPMENTS_PER_TASK, 8 * reach_m, iteration
                )
            )
        )
        costs.append(lots.agg(total(unit_cost * col("bikes"))).first()[0])
        if (
            iteration >= len(_ANCHOR_FRACTIONS)
            and costs[-1] >= (1 - min_improvement) * costs[-1 - len(_ANCHOR_FRACTIONS)]
        ):
            break
    return (
        lots.where(_shipment_distance().isNotNull())
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.sum("bikes").alias("bikes"),
            F.max(_shipment_distance()).alias("distance_m"),
        )
    )


def _shipment_distance() -> Column:
    """Return a shipment's distance in metres, or null if it lacks an origin or destination."""
    has_both_endpoints = isnotnull("from_station_id") & isnotnull("to_station_id")
    return when(has_both_endpoints, distance_m(*map(col, _FROM[1:] + _TO[1:])))


def _split_supply_demand(unbalanced: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        prefix_columns(
            unbalanced.where("gives").drop("gives"), "from_", keep=["bikes"]
        ),
        prefix_columns(
            unbalanced.where("NOT gives").drop("gives"), "to_", keep=["bikes"]
        ),
    )


def _aggregate_by_cell(unbalanced: DataFrame) -> DataFrame:
    """Aggregate each cell's supply and demand into one virtual station each, at their centroids."""
    longitude_rad = radians("longitude")
    return unbalanced.groupBy(col("cell").alias("station_id"), "gives").agg(
        F.round(avg("latitude"), 7).alias("latitude"),
        F.round(
            degrees(atan2(F.sum(sin(longitude_rad)), F.sum(cos(longitude_rad)))), 7
        ).alias("longitude"),
        F.sum("bikes").alias("bikes"),
    )


def _allocate_to_stations(cell_lots: DataFrame, unbalanced: DataFrame) -> DataFrame:
    """Allocate cell-level shipments to the stations in each cell."""
    lots = cell_lots.groupBy(
        col("from_station_id").alias("from_cell"), col("to_station_id").alias("to_cell")
    ).agg(F.sum("bikes").alias("bikes"))

    def allocate(lots: DataFrame, stations: DataFrame, cell_col: str) -> DataFrame:
        allocated = allocate_amounts(
            lots.where(isnotnull(cell_col)), stations, [cell_col], "bikes"
        )
        return allocated.unionByName(
            lots.where(isnull(cell_col)), allowMissingColumns=True
        )

    supply, demand = _split_supply_demand(unbalanced)
    return allocate(
        materialize(allocate(lots, supply, "from_cell")), demand, "to_cell"
    ).select(_SHIPMENT_COLUMNS)


def _with_anchor_position(lots: DataFrame, fraction: float) -> DataFrame:
    """Add the position interpolated at ``fraction`` from each shipment's origin to destination."""
    start, end = (
        {axis: coalesce(f"{prefix}_{axis}", f"{fallback}_{axis}") for axis in SITE}
        for prefix, fallback in (("from", "to"), ("to", "from"))
    )
    delta = {axis: pmod(end[axis] - start[axis] + 180, lit(360)) - 180 for axis in SITE}
    return lots.withColumns(
        {axis: start[axis] + fraction * delta[axis] for axis in SITE}
    )


def _reoptimize_shipments(
    lots: DataFrame, reach_m: int, shortfall_cost: int
) -> DataFrame:
    """Return the minimum-cost shipments for the same supply and demand in each ``territory``."""

    def solve_territory(pdf: pd.DataFrame) -> pd.DataFrame:
        supply, demand = (
            pdf.groupby(keys, as_index=False)["bikes"].sum() for keys in (_FROM, _TO)
        )
        if supply.empty or demand.empty:
            return pdf[_SHIPMENT_COLUMNS]

        distances = distance_matrix(
            supply[_FROM[1:]].to_numpy(), demand[_TO[1:]].to_numpy()
        )
        is_eligible = (distances <= reach_m) & (distances < shortfall_cost)
        savings = np.where(is_eligible, shortfall_cost - distances, 0)
        flow = solve_transportation_problem(
            savings, supply["bikes"].to_numpy(), demand["bikes"].to_numpy()
        )
        flow *= is_eligible
        supply_idx, demand_idx = np.nonzero(flow)
        destinations = {name: demand[name].to_numpy()[demand_idx] for name in _TO}
        planned = pd.concat(
            [
                supply.iloc[supply_idx].assign(
                    **destinations, bikes=flow[supply_idx, demand_idx]
                ),
                supply.assign(bikes=supply["bikes"] - flow.sum(axis=1)),
                demand.assign(bikes=demand["bikes"] - flow.sum(axis=0)),
            ]
        )
        return planned.loc[planned["bikes"] > 0, _SHIPMENT_COLUMNS]

    return repartition_and_group(lots, "territory").applyInPandas(
        solve_territory, lots.select(_SHIPMENT_COLUMNS).schema
    )


def solve_transportation_problem(
    savings: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the integer flow from each row to each column that maximizes total ``savings``.

    Uses successive shortest paths, with a dummy row and column to balance supply and demand.
    """
    excess = supply.sum() - demand.sum()
    supply = np.append(supply, max(-excess, 0))
    demand = np.append(demand, max(excess, 0))
    reduced_cost = savings.max() - np.pad(savings, (0, 1))
    flow = np.zeros_like(reduced_cost)
    while supply.any():
        row_dist, column_dist, prev_column, prev_row = _shortest_paths(
            reduced_cost, flow, supply > 0
        )
        reduced_cost += row_dist[:, None] - column_dist
        for column in sorted(np.flatnonzero(demand), key=column_dist.__getitem__):
            rows, columns = [prev_row[column]], [column]
            while prev_column[rows[-1]] >= 0:
                columns.append(prev_column[rows[-1]])
                rows.append(prev_row[columns[-1]])
            if amount := min(supply[rows[-1]], demand[column]):
                amount = flow[rows[:-1], columns[1:]].min(initial=amount)
                flow[rows, columns] += amount
                flow[rows[:-1], columns[1:]] -= amount
                supply[rows[-1]] -= amount
                demand[column] -= amount
    return flow[:-1, :-1]


def _shortest_paths(
    reduced_cost: np.ndarray, flow: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int], list[int]]:
    """Return each node's distance from the source rows and its predecessor. Reverse edges cost 0."""
    infinity = np.iinfo(np.int64).max
    row_dist = np.where(is_source, 0, infinity)
    column_dist = np.full(reduced_cost.shape[1], infinity)
    prev_column = np.full(len(row_dist), -1)
    prev_row = np.full(len(column_dist), -1)
    rows = np.flatnonzero(is_source)
    while rows.size:
        forward = row_dist[rows, None] + reduced_cost[rows]
        columns = np.flatnonzero(forward.min(axis=0) < column_dist)
        if not columns.size:
            break
        column_dist[columns] = forward[:, columns].min(axis=0)
        prev_row[columns] = rows[forward[:, columns].argmin(axis=0)]
        backward = np.where(flow[:, columns] > 0, column_dist[columns], infinity)
        rows = np.flatnonzero(backward.min(axis=1) < row_dist)
        row_dist[rows] = backward[rows].min(axis=1)
        prev_column[rows] = columns[backward[rows].argmin(axis=1)]
    return row_dist, column_dist, prev_column.tolist(), prev_row.tolist()
