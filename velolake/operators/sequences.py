"""Order-dependent operations for skewed keys whose rows do not fit in one task.

Each operator splits a key's rows into ordered buckets, applies its window within each bucket, and
passes only one summary row per bucket through the window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    when,
    xxhash64,
)

from velolake.functions.times import hour_bucket
from velolake.operators.joins import lookup_join

_NUM_SALTS = 1_024
_BLOCK_UNITS = 256


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount_col`` over a key's earlier rows, and ``key_total``.

    Rows are ordered by ``bucket`` and then by ``order_cols``. Keys and buckets must not be null.
    """
    bucketed = df.withColumn("_slice", bucket)
    key_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.sum(amount_col).alias("_amount"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_amount").over(key_window.orderBy("_slice")) - col("_amount")
            ).alias("_base"),
            F.sum("_amount").over(key_window).alias("key_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, [*keys, "_slice"])
        .withColumn(
            "total_before",
            col("_base") + F.sum(amount_col).over(running_window) - col(amount_col),
        )
        .drop("_slice", "_base")
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its running maximum per key, ordered by ``order_col``.

    The window frame includes rows that tie on ``order_col``. ``bucket`` must be non-decreasing in
    ``order_col``, and keys and buckets must not be null. Scans ``df`` twice.
    """
    bucketed = df.withColumn("_slice", bucket)
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = (
        bucketed.groupBy(*keys, "_slice")
        .agg(*(F.max(name).alias(name) for name in columns))
        .select(
            *keys,
            "_slice",
            *(F.max(name).over(prior_window).alias(f"_{name}") for name in columns),
        )
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    running_max = {
        name: greatest(F.max(name).over(running_window), f"_{name}") for name in columns
    }
    return (
        lookup_join(bucketed, prior_max, [*keys, "_slice"])
        .withColumns(running_max)
        .select(df.columns)
    )


def allocate_amounts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Allocate each key's positive integer amounts from ``left`` rows to ``right`` rows.

    Running totals map the rows on each side to consecutive intervals, and each pair is allocated
    its overlap. This produces fewer pairs than input rows, and binning the range join into short
    blocks keeps the cost linear when a key has many rows on both sides.
    """

    def to_intervals(df: DataFrame, side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), lit(_NUM_SALTS))
        start = col("total_before")
        end = col("total_before") + col(amount_col)
        blocks = sequence(floor(start / _BLOCK_UNITS), floor((end - 1) / _BLOCK_UNITS))
        return with_running_total(df, keys, salt, df.columns, amount_col).select(
            *df.drop(amount_col).columns,
            start.alias(f"_{side}_start"),
            end.alias(f"_{side}_end"),
            explode(blocks).alias("_block"),
        )

    start = greatest("_left_start", "_right_start")
    end = least("_left_end", "_right_end")
    return (
        to_intervals(left, "left")
        .join(to_intervals(right, "right"), [*keys, "_block"])
        .filter((start < end) & (floor(start / _BLOCK_UNITS) == col("_block")))
        .withColumn(amount_col, end - start)
        .drop("_block", "_left_start", "_left_end", "_right_start", "_right_end")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each key's ``median``, ignoring nulls and averaging the middle two for even counts.

    Equal values are counted before the shuffle, and the median is located using running counts
    over narrow value buckets, so a key with many distinct values is spread across tasks.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked = with_running_total(
        counts, keys, rint(col(value_col) * 16), [value_col], "count"
    )
    midpoint = col("key_total") / 2
    count_before = col("total_before")
    middle_values = ranked.filter(
        (count_before <= midpoint) & (count_before + col("count") >= midpoint)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def find_change_points(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each key's first row and every row where ``value_col`` differs from the previous row.

    Adds a 1-based ``ordinal``, ``previous_value``, and the timestamps of the adjacent changes,
    ``previous_time`` and ``next_time``. Timestamps must be unique per key, and the input columns
    must not be null. Work is partitioned by hour, even for a key that changes on every row.
    """
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    hourly_changes = (
        df.select(*keys, time_col, value_col, hour_bucket(col(time_col)).alias("_hour"))
        .withColumn("previous_value", lag(value_col).over(hour_window))
        .filter(_is_change(value_col))
        .withColumns(
            {
                "ordinal": row_number().over(hour_window),
                "previous_time": lag(time_col).over(hour_window),
                "next_time": lead(time_col).over(hour_window),
            }
        )
    )
    return _merge_change_points(hourly_changes, keys, col("_hour"), time_col, value_col)


def _merge_change_points(
    changes: DataFrame,
    keys: Sequence[str],
    period: Column,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Merge change points computed separately for each ``period`` into one sequence per key.

    Other periods affect only a period's first two changes and depend only on its last. At most
    three rows per period therefore enter the key-wide window; the rest stay partitioned by period.
    """
    local_ordinal = col("_turn")
    is_leading = local_ordinal <= 2
    is_interior = col("_lane").isNotNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    # A period's last change also counts the interior changes before it.
    running_count = F.sum(greatest(local_ordinal - 2, lit(1))).over(merge_window)
    merged = (
        changes.withColumnRenamed("ordinal", "_turn")
        .withColumn("_lane", when(~is_leading & col("next_time").isNotNull(), period))
        .withColumn(
            "previous_value",
            coalesce("previous_value", lag(value_col).over(merge_window)),
        )
        .filter(_is_change(value_col))
        .withColumns(
            {
                "ordinal": running_count,
                "_time_before": lag(time_col).over(merge_window),
                "next_time": coalesce("next_time", lead(time_col).over(merge_window)),
            }
        )
    )
    second_ordinal = F.max(when(local_ordinal == 2, col("ordinal"))).over(
        Window.partitionBy(*keys, period)
    )
    previous_time = when(is_leading, col("_time_before")).otherwise(
        col("previous_time")
    )
    return merged.select(
        *keys,
        time_col,
        value_col,
        when(is_interior, second_ordinal + local_ordinal - 2)
        .otherwise(col("ordinal"))
        .alias("ordinal"),
        "previous_value",
        previous_time.alias("previous_time"),
        "next_time",
    )


def _is_change(value_col: str) -> Column:
    return ~col(value_col).eqNullSafe(col("previous_value"))
