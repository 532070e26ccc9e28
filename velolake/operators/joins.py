"""Joins that handle skewed keys and tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from velolake.functions.aggregates import total
from velolake.session import repartition_by_keys

BROADCAST_BYTES = 64 * 2**20

# Estimated size of a fixed-width value, including hash table overhead.
_BYTES_PER_FIELD = 24


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to the result of an aggregation or a window.

    The rebalance hint adds a shuffle boundary after ``lookup``. Adaptive query execution (AQE) then
    sees its actual size and broadcasts it only if it is small. Otherwise AQE can split the skewed
    partitions of ``rows``, which it cannot do while the join shares a stage with the aggregation.
    """
    join_on = on if isinstance(on, str | Column) else list(on)
    return rows.join(lookup.hint("rebalance"), join_on, how)


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a flat table if its estimated size is at most ``max_bytes``.

    Use this for joins directly against a scan, which AQE would start shuffling before it knows
    the size of the other side. ``table`` is read twice, so it should be materialized.
    """
    fixed_bytes = count("*") * len(table.columns) * _BYTES_PER_FIELD
    string_bytes = (
        total(octet_length(name)) for name, dtype in table.dtypes if dtype == "string"
    )
    (estimated_bytes,) = table.agg(sum(string_bytes, fixed_bytes)).first()
    return broadcast(table) if estimated_bytes <= max_bytes else table


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Run a many-to-many inner join, salting each ``right`` key into shards of ``rows_per_shard``.

    AQE detects skew from the bytes read, so it misses keys with small input but large join
    output. ``right`` is read twice, so it should be materialized.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        .filter("_shards > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(rows, skewed_keys, keys, "left")
            .withColumn("_shard", salt)
            .drop("_shards")
        )
        return repartition_by_keys(salted, *keys, "_shard")

    num_shards = coalesce("_shards", lit(1))
    replicated_left = add_salt(left, explode(sequence(lit(0), num_shards - 1)))
    salted_right = add_salt(right, pmod(xxhash64(*right.columns), num_shards))
    return replicated_left.join(salted_right.hint("merge"), [*keys, "_shard"]).drop(
        "_shard"
    )


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column not in ``keep`` to avoid name collisions in a self-join."""
    return rows.toDF(
        *(name if name in keep else prefix + name for name in rows.columns)
    )
