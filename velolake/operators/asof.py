"""As-of join of a large table to one time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, greatest, lead, least, sequence

from velolake.functions.times import epoch_micros, floor_div
from velolake.operators.joins import lookup_join


def asof_join(
    rows: DataFrame,
    series: DataFrame,
    time_col: str,
    series_time_col: str,
    tolerance: timedelta,
    bucket_width: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Left join each row to the latest ``series`` row at or before it, within ``tolerance``.

    ``series`` must have one row per timestamp. Each is converted to a validity interval and
    exploded into every time bucket it overlaps, which turns the search into an equi-join with at
    most one match per row. ``rows`` is never sorted by time, however many share a timestamp. Each
    row is compared with its bucket's intervals: at most 61 for one-minute buckets and a series
    with whole-second timestamps.
    """
    tolerance_micros, bucket_micros = (
        span // timedelta(microseconds=1) for span in (tolerance, bucket_width)
    )
    start, block = col("_start"), col("_block")

    # An interval is truncated at the next row, found with a window partitioned by time block. Each
    # row is replicated to every block within its tolerance and clipped to that block's bounds.
    block_micros = tolerance_micros + bucket_micros
    next_start = lead(start).over(Window.partitionBy(block).orderBy(start))
    intervals = (
        series.withColumn("_start", epoch_micros(col(series_time_col)))
        .withColumn(
            "_block", _explode_buckets(start, start + tolerance_micros, block_micros)
        )
        .withColumn(
            "_until",
            least(next_start, start + tolerance_micros + 1, (block + 1) * block_micros)
            - 1,
        )
        .withColumn("_from", greatest(start, block * block_micros))
        .filter("_from <= _until")
        .withColumn(
            "_bucket", _explode_buckets(col("_from"), col("_until"), bucket_micros)
        )
    )

    event_time = col("_moment")
    same_bucket = floor_div(event_time, bucket_micros) == col("_bucket")
    join_condition = same_bucket & event_time.between(col("_from"), col("_until"))
    timestamped_rows = rows.withColumn("_moment", epoch_micros(col(time_col)))
    return lookup_join(timestamped_rows, intervals, join_condition, "left").select(
        *rows.columns, *series.columns
    )


def _explode_buckets(start: Column, end: Column, width: int) -> Column:
    return explode(sequence(floor_div(start, width), floor_div(end, width)))
