"""Deterministic k-means with multiple initializations, seeded from a sample and scored on all rows.

A single initialization, as in Spark ML, can reach a poor local optimum that depends on partitioning.
"""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from velolake.session import materialize
from velolake.sources.files import create_literal_df

SAMPLE_VECTORS = 512
NUM_INITIALIZATIONS = 30


class ClusteringResult(NamedTuple):
    """Each row's ``cluster_id`` and ``distance``, and each cluster's ``size`` and ``mean``."""

    members: DataFrame
    clusters: DataFrame


def k_means(rows: DataFrame, name: str, vector_col: str, k: int) -> ClusteringResult:
    """Group rows into ``k`` non-empty clusters, or fewer if there are fewer distinct vectors.

    Each pass over the rows runs one Lloyd iteration for all candidates and keeps the best half.
    The last candidate is refined until it stops improving. Clusters are numbered from 0 in order
    of their minimum value in the ID column ``name``.
    """
    rows = materialize(rows.select(name, col(vector_col).alias("vector")))
    candidates, centres, best_summary = (
        _initialize_centres(rows, k),
        np.empty((0, 0)),
        [],
    )
    while candidates:
        results = zip(
            _summarize_clusters(rows, name, candidates), candidates, strict=True
        )
        ranked = sorted(results, key=lambda result: _clustering_cost(result[0]))
        if _clustering_cost(ranked[0][0]) >= _clustering_cost(best_summary):
            break
        best_summary, centres = ranked[0]
        top_half = ranked[: (len(ranked) + 1) // 2]
        candidates = [
            np.array([cluster.mean for cluster in summary]) for summary, _ in top_half
        ]

    cluster_rows = [
        (cluster.centre, cluster_id, cluster.size, cluster.mean)
        for cluster_id, cluster in enumerate(
            sorted(best_summary, key=lambda cluster: cluster.lowest)
        )
    ]
    schema = "centre int, cluster_id int, size bigint, mean array<double>"
    clusters = create_literal_df(rows.sparkSession, cluster_rows, schema).coalesce(1)
    members = (
        rows.withColumn("centre", _nearest_centre(_centres_literal([centres])[0]))
        .join(broadcast(clusters), "centre")
        .select(
            name, "cluster_id", sqrt(_squared_distance(col("mean"))).alias("distance")
        )
    )
    return ClusteringResult(members, clusters.drop("centre"))


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("vector", centre, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, value: acc + value)


def _centres_literal(candidates: list[np.ndarray]) -> Column:
    centres_json = str([centres.tolist() for centres in candidates])
    return from_json(lit(centres_json), "array<array<array<double>>>")


def _nearest_centre(centres: Column) -> Column:
    indexed_distances = transform(
        centres,
        lambda centre, index: struct(_squared_distance(centre), index.alias("index")),
    )
    return array_min(indexed_distances)["index"]


def _summarize_clusters(
    rows: DataFrame, name: str, candidates: list[np.ndarray]
) -> list[list[Row]]:
    """Return one summary row per non-empty cluster for each candidate set of centres."""
    coordinates = [f"vector[{index}]" for index in range(candidates[0].shape[1])]
    means = ", ".join(f"round(avg({value}), 12)" for value in coordinates)
    variance = " + ".join(f"var_pop({value})" for value in coordinates)
    nearest = posexplode(transform(_centres_literal(candidates), _nearest_centre))
    assignments = rows.select("*", nearest.alias("start", "centre"))
    clusters = assignments.groupBy("start", "centre").agg(
        count("*").alias("size"),
        F.min(name).alias("lowest"),
        expr(f"array({means}) AS mean"),
        expr(f"count(*) * ({variance}) AS scatter"),
    )
    by_candidate = groupby(sorted(clusters.collect()), lambda cluster: cluster.start)
    return [list(summary) for _, summary in by_candidate]


def _clustering_cost(summary: list[Row]) -> tuple[int, np.float32]:
    """Rank by most clusters, then lowest inertia, rounded to be independent of summation order."""
    return -len(summary), np.float32(sum(cluster.scatter for cluster in summary))


def _initialize_centres(rows: DataFrame, k: int) -> list[np.ndarray]:
    """Return the distinct centre sets from ``NUM_INITIALIZATIONS`` k-means++ runs on the sample."""
    vectors, weights = _weighted_sample(rows)
    if len(vectors) <= k:
        return [vectors] if len(vectors) else []
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((vectors[:, None] - centres) ** 2).sum(axis=2)

    def fit_sample() -> tuple[float, np.ndarray]:
        centres = vectors[[rng.choice(len(vectors), p=weights / weights.sum())]]
        while len(centres) < k:
            scores = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, vectors[rng.choice(len(scores), p=scores / scores.sum())]]
            )
        best = (np.inf, centres)
        while True:
            distances = squared_distances(centres)
            member_weights = (
                distances.argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            cost = weights @ distances.min(axis=1)
            if cost >= best[0] or not member_weights.any(axis=1).all():
                return best
            best = (cost, centres)
            centres = (
                member_weights @ vectors / member_weights.sum(axis=1, keepdims=True)
            )

    return list(dict(fit_sample() for _ in range(NUM_INITIALIZATIONS)).values())


def _weighted_sample(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Draw a priority sample of the distinct vectors, weighted by the rows each represents.

    Vectors with a large norm are favoured, so that rare, distant outliers that need their own
    cluster are not missed.
    """
    squared_norm = aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
    mean_squared_norm = rows.agg(F.round(avg(squared_norm), 9) + 1e-9).scalar()
    uniform_hash = (pmod(xxhash64("vector"), lit(2**52)) + 1) / 2**52
    sample = (
        rows.groupBy("vector")
        .agg(count("*").alias("copies"))
        .withColumn("importance", col("copies") * (squared_norm + mean_squared_norm))
        .withColumn("priority", col("importance") / uniform_hash)
        .orderBy(desc("priority"))
        .limit(SAMPLE_VECTORS + 1)
        .collect()
    )
    threshold = sample.pop().priority if len(sample) > SAMPLE_VECTORS else 0.0
    weights = [row.copies * max(1.0, threshold / row.importance) for row in sample]
    return np.array([row.vector for row in sample]), np.array(weights)
