"""Aggregates and window frames shared across reports."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_date, when


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, defaulting to 0."""
    return total(when(condition, value))


def trailing_days_window(date_column: str, days: int, *keys: str) -> WindowSpec:
    """Return a window of ``days`` calendar days ending on the row's date, counting missing days."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(1 - days, 0)
    )
