"""Range partitioning that co-locates equal keys and salts hot keys to limit skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    col,
    desc,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

KeepPolicy = Literal["smallest", "largest"]

HOT_KEY_ROWS = 256

# Caps the broadcast size. Any key ranked below this limit has under 1 in 100,000 of the rows.
SPLIT_KEYS = 100_000


def range_partition(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Partition ``df`` by sampled ranges of ``keys`` and a new salt column, ``shard``.

    ``shard`` is null for most keys, so each key's rows go to one task. A key with more than
    ``hot_key_rows`` rows has its n rows hashed by ``document.doc_id`` into sqrt(n) shards, which
    keeps both shard size and shard count small. The caller must merge the per-shard results.
    A window partitioned by ``keys`` and ``shard`` needs no further shuffle.
    """
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > hot_key_rows)
        .orderBy(desc("count"), *keys)
        .limit(SPLIT_KEYS)
        .select(*keys, ceil(sqrt("count")).alias("shards"))
    )
    return (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn("shard", pmod(xxhash64("document.doc_id"), col("shards")))
        .drop("shards")
        .repartitionByRange(*keys, "shard")
    )


def keep_priority(keep: KeepPolicy) -> Column:
    """Build a sort key that is lowest for the ``document`` to keep. Null ids sort last."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    doc_id = col("document.doc_id")
    return struct(
        doc_id.isNull().alias("is_null"),
        (doc_id if keep == "smallest" else bitwise_not(doc_id)).alias("rank"),
        col("document"),
    )
