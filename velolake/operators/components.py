"""Connected components of a graph whose edges mostly join nearby nodes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from velolake.operators.joins import lookup_join
from velolake.session import materialize

EDGES_PER_CHUNK = 2_000_000


def with_node_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row and materialize the result to keep the IDs stable.

    Hashing a 64-bit integer is one-to-one. It randomizes the node order, which
    ``with_components`` needs to contract long paths quickly.
    """
    return materialize(rows.withColumn("node", xxhash64(monotonically_increasing_id())))


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    tile_cols: Sequence[str],
    chunk_size: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add a ``component`` label to ``nodes``, equal if and only if ``edges`` connect the nodes.

    Edges have ``node``, ``near_node`` and the non-negative integer columns ``tile_cols``. Each pass
    contracts the edges within a partition, ``chunk_size`` at a time, and forwards only the edges
    between local components to the next pass, which uses larger tiles. Tiles affect performance
    only: even without locality a pass removes a fixed fraction of the nodes, and no component has
    to fit in a single task.
    """
    edges = edges.select(
        "node", "near_node", *(col(axis).cast("bigint") for axis in tile_cols)
    )
    star_schema = ", ".join(f"{name} bigint" for name in ("node", "root", *tile_cols))

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _label_local_components(chunk) for chunk in _rebatch(batches, chunk_size)
        )

    labels_by_pass = []
    while True:
        partitioned_edges = edges.hint("rebalance", *tile_cols).sortWithinPartitions(
            *tile_cols
        )
        star_edges = materialize(
            partitioned_edges.mapInPandas(contract_partition, star_schema)
        )
        labels = star_edges.groupBy("node").agg(
            F.min("root").alias("label"),
            (F.min("root") != F.max("root")).alias("is_shared"),
        )
        labels_by_pass.append(labels.select("node", "label"))
        if labels.where("is_shared").isEmpty():
            break
        edges = (
            _relabel(
                _relabel(star_edges, "node", labels_by_pass[-1]),
                "root",
                labels_by_pass[-1],
            )
            .where("node != root")
            .groupBy("node", col("root").alias("near_node"))
            .agg(*(shiftright(F.min(axis), 4).alias(axis) for axis in tile_cols))
        )

    labels = labels_by_pass.pop()
    while labels_by_pass:
        labels = _relabel(labels_by_pass.pop(), "label", labels)
    return _relabel(nodes.withColumn("component", col("node")), "component", labels)


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined = lookup_join(rows, label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    """Regroup ``batches`` into DataFrames of ``batch_size`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= batch_size:
            combined = pd.concat(buffer)
            yield combined.iloc[:batch_size]
            buffer = [combined.iloc[batch_size:]]
            num_rows = num_rows - batch_size
    if num_rows:
        yield pd.concat(buffer)


def _label_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Return each node in ``edges`` with its component's minimum node ID and one of its tiles."""
    endpoints = edges[["node", "near_node"]].to_numpy()
    nodes, first_index, inverse = np.unique(
        endpoints.ravel(), return_index=True, return_inverse=True
    )
    links = inverse.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(links := links[links[:, 0] != links[:, 1]]):
        np.minimum.at(root, links.max(axis=1), links.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        links = root[links]
    tiles = edges.drop(columns=["node", "near_node"]).iloc[first_index // 2]
    return tiles.assign(node=nodes, root=nodes[root])
