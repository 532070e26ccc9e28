"""Distributed greedy bipartite matching with the same result as the sequential algorithm."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, shiftright
from pyspark.sql.types import StructType

from velolake.session import materialize, repartition_and_group

_EDGES_PER_CHUNK = 4_096


def greedy_matching(
    edges: DataFrame,
    group_col: str,
    left_col: str,
    right_col: str,
    cost_col: str,
    tile_cols: Sequence[str],
) -> DataFrame:
    """Select edges between unmatched nodes in (cost, left, right) order within each ``group_col``.

    ``tile_cols`` must be non-negative integer columns that depend only on the left node, so a task
    sees every edge of its left nodes. A task matches an edge only after rejecting all earlier
    edges of the right node, which it checks using the edge's rank for that node. Edges that
    depend on another task are deferred to the next iteration, which uses larger tiles.
    """
    sort_cols = [cost_col, left_col, right_col]
    right_window = Window.partitionBy(group_col, right_col).orderBy(*sort_cols)
    schema = StructType(list(edges.schema)).add("_kept", "boolean")

    def match_tile(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in sort_cols])
        left_ids, right_ids = (
            pd.factorize(group[name].to_numpy())[0] for name in (left_col, right_col)
        )
        local_ranks = pd.Series(right_ids).groupby(right_ids).cumcount().to_numpy() + 1
        is_matched, is_pending = _resolve_edges(
            left_ids, right_ids, group["_turn"].to_numpy() == local_ranks
        )
        flagged = group.drop_columns("_turn").append_column(
            "_kept", pa.array(is_matched)
        )
        return flagged.filter(is_matched | is_pending)

    matches = []
    while True:
        ranked = edges.withColumn("_turn", row_number().over(right_window))
        results = materialize(
            repartition_and_group(ranked, group_col, *tile_cols).applyInArrow(
                match_tile, schema
            )
        )
        matches.append(results.where("_kept").drop("_kept", *tile_cols))
        pending = results.where("NOT _kept").drop("_kept")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, matches)
        edges = pending.join(
            matches[-1].select(group_col, right_col),
            [group_col, right_col],
            "left_anti",
        )
        edges = edges.withColumns({axis: shiftright(axis, 2) for axis in tile_cols})


def _resolve_edges(
    left_ids: np.ndarray, right_ids: np.ndarray, is_eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the sorted edges: matched, and not resolvable within this task.

    An edge that is the first remaining one at both endpoints is matched regardless of the other
    edges, so all such edges in a chunk are matched in one vectorized step.
    """
    is_matched = np.zeros(len(left_ids), bool)
    endpoints = np.column_stack([left_ids, right_ids + len(left_ids)])
    is_node_matched, is_node_blocked = np.zeros((2, 2 * len(left_ids)), bool)
    for candidates in np.array_split(
        np.arange(len(endpoints)), len(endpoints) // _EDGES_PER_CHUNK + 1
    ):
        while True:
            candidates = candidates[~is_node_matched[endpoints[candidates]].any(axis=1)]
            is_first = np.zeros(2 * len(candidates), bool)
            is_first[np.unique(endpoints[candidates], return_index=True)[1]] = True
            has_priority = (
                is_first.reshape(-1, 2) & ~is_node_blocked[endpoints[candidates]]
            )
            selected = candidates[has_priority.all(axis=1) & is_eligible[candidates]]
            if not len(selected):
                break
            is_matched[selected] = is_node_matched[endpoints[selected]] = True
        is_node_blocked[endpoints[candidates]] = True
    return is_matched, ~is_node_matched[endpoints].any(axis=1)
