"""Morning origin-destination flows between grid cells, estimated from departures and arrivals."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence

from velolake.functions.geo import map_cell
from velolake.functions.times import is_weekend
from velolake.operators.joins import prefix_columns
from velolake.plans.hourly import flow_hours
from velolake.session import materialize, repartition_and_group

MORNING_HOURS = (6, 9)
BLOCK_CELLS = 64
ITERATIONS_PER_SHUFFLE = 4

_CELL_KEY = ("lat_cell", "lon_cell")


def compute_morning_totals(hourly_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Sum departures and arrivals per grid cell on weekday mornings (UTC)."""
    hour = col("join_hour")
    sum_exprs = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
    return (
        flow_hours(hourly_df)
        .where(F.hour(hour).between(*MORNING_HOURS) & ~is_weekend(hour))
        .groupBy("station_id")
        .agg(*sum_exprs)
        .join(positions_df, "station_id")
        .groupBy(
            map_cell(col("latitude")).alias("lat_cell"),
            map_cell(col("longitude")).alias("lon_cell"),
        )
        .agg(*sum_exprs)
    )


def estimate_flow_matrix(
    cells_df: DataFrame, max_offset: int = 5, iterations: int = 20
) -> DataFrame:
    """Estimate bike flows between cells up to ``max_offset`` apart using a gravity model.

    The model is fitted to the cell totals by iterative proportional fitting. Every flow equals
    ``push(origin) * pull(destination) * distance_decay``, so each iteration updates only two
    balancing factors per cell, and the full matrix is built only at the end.
    """
    fitted_df = cells_df.withColumns(
        {"push": (col("departures") > 0).cast("double"), "pull": lit(0.0)}
    )
    for completed in range(0, iterations, ITERATIONS_PER_SHUFFLE):
        fitted_df = _run_block_iterations(
            fitted_df, max_offset, min(ITERATIONS_PER_SHUFFLE, iterations - completed)
        )
    fitted_df = materialize(fitted_df)

    offsets = explode(sequence(lit(-max_offset), lit(max_offset)))
    lat_offset = col("north")
    lon_offset = col("east")
    dest_keys = [f"dest_{axis}" for axis in _CELL_KEY]
    return (
        fitted_df.where("departures > 0")
        .select(*_CELL_KEY, "push", offsets.alias("north"))
        .withColumn("east", offsets)
        .withColumn("dest_lat_cell", col("lat_cell") + lat_offset)
        .withColumn("dest_lon_cell", col("lon_cell") + lon_offset)
        .join(prefix_columns(fitted_df.where("arrivals > 0"), "dest_"), dest_keys)
        .select(
            *(col(axis).alias(f"origin_{axis}") for axis in _CELL_KEY),
            *dest_keys,
            (
                col("push") * col("dest_pull") * _distance_decay(lat_offset, lon_offset)
            ).alias("bikes"),
        )
    )


def _distance_decay(
    lat_offset: Column | int, lon_offset: Column | int
) -> Column | float:
    return 1 / (1 + lat_offset * lat_offset + lon_offset * lon_offset)


def _run_block_iterations(
    cells_df: DataFrame, max_offset: int, iterations: int
) -> DataFrame:
    """Run several fitting iterations on square blocks of the grid with a single shuffle.

    Each iteration propagates updates up to ``2 * max_offset`` cells. Padding a block with a halo
    of that width per iteration makes the factors of its interior cells exact. With the defaults,
    a padded block holds at most 144 x 144 cells, regardless of the number of stations.
    """
    halo_width = 2 * max_offset * iterations
    columns = cells_df.columns

    def fit_block(block_key: tuple[int, int], block_pdf: pd.DataFrame) -> pd.DataFrame:
        coords = block_pdf[list(_CELL_KEY)].to_numpy()
        push = block_pdf["push"].to_numpy()
        for _ in range(iterations):
            pull = _compute_balancing_factors(
                block_pdf["arrivals"].to_numpy(), push, coords, max_offset
            )
            push = _compute_balancing_factors(
                block_pdf["departures"].to_numpy(), pull, coords, max_offset
            )
        is_interior = (coords // BLOCK_CELLS == block_key).all(axis=1)
        return block_pdf.assign(push=push, pull=pull).loc[is_interior, columns]

    replicated_df = cells_df
    for axis in _CELL_KEY:
        first_block, last_block = (
            floor((col(axis) + offset) / BLOCK_CELLS)
            for offset in (-halo_width, halo_width)
        )
        replicated_df = replicated_df.withColumn(
            f"{axis}_block", explode(sequence(first_block, last_block))
        )
    blocks = repartition_and_group(
        replicated_df, *(f"{axis}_block" for axis in _CELL_KEY)
    )
    return blocks.applyInPandas(fit_block, cells_df.schema)


def _compute_balancing_factors(
    totals: np.ndarray,
    opposite_factors: np.ndarray,
    coords: np.ndarray,
    max_offset: int,
) -> np.ndarray:
    """Compute the factors that scale each cell's flows to its total, given ``opposite_factors``."""
    row_idx, col_idx = (coords - coords.min(axis=0) + max_offset).T
    grid = np.zeros((row_idx.max() + max_offset + 1, col_idx.max() + max_offset + 1))
    grid[row_idx, col_idx] = opposite_factors
    weighted_sums = sum(
        grid[row_idx + lat_offset, col_idx + lon_offset]
        * _distance_decay(lat_offset, lon_offset)
        for lat_offset, lon_offset in product(
            range(-max_offset, max_offset + 1), repeat=2
        )
    )
    return np.divide(
        totals, weighted_sums, out=np.zeros(len(totals)), where=weighted_sums > 0
    )
