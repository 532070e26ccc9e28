"""Approximate nearest neighbour search using a multi-level inverted file (IVF) index.

Intended for vectors of moderate dimension. Each vector is assigned to the inverted list of its
nearest pivot and probes the lists of its closest few pivots. Those pivots are found by running the
same search recursively on far fewer vectors, until the targets are small enough to broadcast.
List size is therefore independent of the total number of vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from velolake.operators.joins import lookup_join
from velolake.operators.latest import top_per_key
from velolake.session import materialize, repartition_and_group

CALIBRATION_VECTORS = 256
CALIBRATION_PAIRS = 2_048

_DISTANCES_PER_BLOCK = 4_000_000
_NEAREST_FIRST = ["distance", "near"]


@dataclass(frozen=True)
class IndexConfig:
    """IVF settings: about ``file_size`` vectors per list and at most ``top_size`` at the top level.

    The number of lists to probe is calibrated at each level so that a sample of queries reaches
    the target ``recall``.
    """

    recall: float = 0.98
    file_size: int = 256
    top_size: int = 4_096

    def search(
        self, queries: DataFrame, targets: DataFrame, k: int, level: int = 0
    ) -> DataFrame:
        """Find ``k`` approximate nearest targets per query. Targets must be a subset of queries."""
        if targets.count() <= self.top_size:
            return _search_small_target_set(queries, targets.toPandas(), k)
        is_pivot = pmod(xxhash64("name", lit(level)), lit(self.file_size)) == 0
        pivots = materialize(targets.where("turn = 1").where(is_pivot))
        if pivots.isEmpty():
            return self.search(queries, targets, k, level + 1)

        # Every list contains at least its pivot, so probing k lists always yields enough neighbours.
        num_probes = max(
            _calibrate_probe_count(queries, targets, pivots, k, self.recall), k
        )
        probes = self.search(queries, pivots, num_probes, level + 1)
        target_flags = targets.select("name", lit(True).alias("is_target"))
        entries = probes.selectExpr("seeker AS name", "near AS file", "place").join(
            queries.join(target_flags, "name", "left").fillna({"is_target": False}),
            "name",
        )

        def search_inverted_list(group: pd.DataFrame) -> pd.DataFrame:
            members = group[group["is_target"] & (group["place"] == 1)]
            return _find_matches(group, members, k) if len(members) else pd.DataFrame()

        candidates = repartition_and_group(entries, "file").applyInPandas(
            search_inverted_list, _match_schema(queries)
        )
        return top_per_key(candidates, ["seeker"], _NEAREST_FIRST, k, "place")


def find_nearest_vectors(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    k: int,
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find ``k`` approximate neighbours per row, with their rank (``place``) and exact ``distance``.

    Only the first ``k + 1`` copies of a duplicate vector are indexed; the rest reuse their results.
    """
    df = materialize(
        df.select(col(id_col).alias("name"), col(vector_col).alias("vector"))
    )
    indexed = materialize(top_per_key(df, ["vector"], ["name"], k + 1, "turn"))
    distinct_vectors = indexed.where("turn = 1").select(
        "vector", col("name").alias("seeker")
    )
    matches = index.search(indexed, indexed, k + 1)
    neighbours = lookup_join(
        lookup_join(df, distinct_vectors, "vector"), matches, "seeker"
    ).where("name != near")
    return top_per_key(neighbours, ["name"], _NEAREST_FIRST, k, "place").select(
        col("name").alias(id_col),
        "place",
        col("near").alias(f"near_{id_col}"),
        "distance",
    )


def exact_knn(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    # Centring keeps the fast dot-product ranking accurate for nearly equal vectors.
    centroid = targets.mean(axis=0)
    centred = targets - centroid
    half_sq_norms = (centred**2).sum(axis=1) / 2
    block_rows = max(1, _DISTANCES_PER_BLOCK // max(len(targets), k * targets.shape[1]))
    indices, distances = [], []
    for start in range(0, len(queries), block_rows):
        block = queries[start : start + block_rows]
        scores = half_sq_norms - (block - centroid) @ centred.T
        top_indices = np.argpartition(scores, k - 1, axis=1)[:, :k]
        exact_distances = np.linalg.norm(targets[top_indices] - block[:, None], axis=2)
        order = np.lexsort((top_indices, exact_distances))
        indices.append(np.take_along_axis(top_indices, order, axis=1))
        distances.append(np.take_along_axis(exact_distances, order, axis=1))
    return np.concatenate(indices), np.concatenate(distances)


def _match_schema(df: DataFrame) -> str:
    id_type = df.schema["name"].dataType.simpleString()
    return f"seeker {id_type}, near {id_type}, distance double, place int"


def _find_matches(queries: pd.DataFrame, targets: pd.DataFrame, k: int) -> pd.DataFrame:
    indices, distances = exact_knn(
        np.stack(queries["vector"]), np.stack(targets["vector"]), k
    )
    return pd.DataFrame(
        {
            "seeker": queries["name"].to_numpy().repeat(indices.shape[1]),
            "near": targets["name"].to_numpy()[indices.ravel()],
            "distance": distances.ravel(),
            "place": np.tile(np.arange(indices.shape[1]) + 1, len(indices)),
        }
    )


def _search_small_target_set(
    queries: DataFrame, targets: pd.DataFrame, k: int
) -> DataFrame:
    """Run an exact k-NN search for any number of queries by broadcasting a small target set."""
    broadcast_targets = queries.sparkSession.sparkContext.broadcast(targets)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_matches(batch, broadcast_targets.value, k) for batch in batches)

    return queries.mapInPandas(search, _match_schema(queries))


def _search_small_query_set(
    queries: pd.DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Return the exact nearest target rows for a small query set, with the query id in ``seeker``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_matches(queries, batch, k) for batch in batches)

    candidates = targets.mapInPandas(search, _match_schema(targets))
    nearest = top_per_key(candidates, ["seeker"], _NEAREST_FIRST, k, "place")
    return nearest.selectExpr("seeker", "near AS name").join(targets, "name")


def _calibrate_probe_count(
    queries: DataFrame, targets: DataFrame, pivots: DataFrame, k: int, recall: float
) -> int:
    """Return the number of inverted lists that sampled queries must probe to reach ``recall``."""
    sample = queries.orderBy(xxhash64("name")).limit(CALIBRATION_VECTORS).toPandas()
    ground_truth = _search_small_query_set(sample, targets, k).orderBy(
        xxhash64("seeker", "name")
    )
    pairs = ground_truth.limit(CALIBRATION_PAIRS).toPandas()
    assigned_pivots = _search_small_query_set(
        pairs.drop_duplicates("name"), pivots, 1
    ).toPandas()
    query_vectors = np.stack(sample.set_index("name")["vector"].loc[pairs["seeker"]])
    pivot_vectors = np.stack(
        assigned_pivots.set_index("seeker")["vector"].loc[pairs["name"]]
    )

    def count_closer_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["vector"])
            closer_counts = [
                (
                    ((vectors - query) ** 2).sum(axis=1) < ((pivot - query) ** 2).sum()
                ).sum()
                for query, pivot in zip(query_vectors, pivot_vectors, strict=True)
            ]
            yield pd.DataFrame(
                {"pair": range(len(closer_counts)), "nearer": closer_counts}
            )

    partial_counts = pivots.mapInPandas(count_closer_pivots, "pair int, nearer bigint")
    pivot_ranks = [
        rank for _, rank in partial_counts.groupBy("pair").sum("nearer").collect()
    ]
    return int(np.quantile(pivot_ranks, recall, method="higher")) + 1
