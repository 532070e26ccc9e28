"""Test the commuter flow matrix against dense iterative proportional fitting (IPF)."""

import numpy as np
import pytest

from tests.support.compare import ask, collect_sorted_rows
from velolake.spatial.commutes import estimate_flow_matrix
from velolake.spatial.queries import commute_flow_matrix

MORNING_TOTALS_SQL = """
    SELECT lat_cell, lon_cell, sum(departures)::BIGINT, sum(arrivals)::BIGINT
    FROM changes JOIN located USING (station_id)
    WHERE net_change IS NOT NULL AND day_type = 'weekday' AND hour_of_day BETWEEN 6 AND 9
    GROUP BY ALL
"""


def dense_fit(cells: np.ndarray) -> np.ndarray:
    origins = cells[cells[:, 2] > 0]
    destinations = cells[cells[:, 3] > 0]
    offsets = origins[:, None, :2] - destinations[None, :, :2]
    in_range = np.abs(offsets).max(axis=2) <= 5
    flow_matrix = in_range / (1 + (offsets**2).sum(axis=2))
    for _ in range(20):
        flow_matrix *= destinations[:, 3] / np.where(
            in_range.any(axis=0), flow_matrix.sum(axis=0), 1
        )
        flow_matrix *= (
            origins[:, 2] / np.where(in_range.any(axis=1), flow_matrix.sum(axis=1), 1)
        )[:, None]
    flows = [
        (*origins[row, :2], *destinations[column, :2], flow_matrix[row, column])
        for row, column in np.argwhere(in_range)
    ]
    return np.array(sorted(flows))


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_flows_match_dense_ipf(request, spark, folder):
    folder = request.getfixturevalue(folder)
    expected = dense_fit(ask(folder, MORNING_TOTALS_SQL).to_numpy())
    np.testing.assert_allclose(
        collect_sorted_rows(commute_flow_matrix(spark, folder)), expected, rtol=1e-9
    )


def test_flows_on_narrow_grid_with_zero_marginals_and_isolated_cells(spark):
    rng = np.random.default_rng(4)
    coordinates = np.unique(rng.integers((-3, -300), (4, 300), (500, 2)), axis=0)
    totals = np.maximum(rng.integers(-20, 60, coordinates.shape), 0)
    cells = np.vstack(
        [
            np.hstack([coordinates, totals]),
            [[90, 0, 5, 0], [-90, 0, 0, 5], [50, 0, 3, 9]],
        ]
    )
    schema = "lat_cell bigint, lon_cell bigint, departures bigint, arrivals bigint"
    flows_df = estimate_flow_matrix(spark.createDataFrame(cells.tolist(), schema))
    np.testing.assert_allclose(
        collect_sorted_rows(flows_df), dense_fit(cells), rtol=1e-9
    )
