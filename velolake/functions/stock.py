"""Station stock and occupancy measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

EMPTY = "empty"
FULL = "full"


def is_empty(bikes: Column) -> Column:
    """Return whether the bike count is zero; false for null."""
    return bikes.eqNullSafe(0)


def is_full(bikes: Column, docks: Column) -> Column:
    """Return whether bikes equal docks, including broken docks; false if either is null."""
    return coalesce(bikes == docks, lit(False))


def is_stressed(bikes: Column, docks: Column) -> Column:
    """Return whether a station is empty or full."""
    return is_empty(bikes) | is_full(bikes, docks)


def stress_state(bikes: Column, docks: Column) -> Column:
    """Classify a station as ``empty`` or ``full``; null otherwise."""
    return when(bikes == 0, EMPTY).when(bikes == docks, FULL)


def utilization_pct(bikes: Column, docks: Column) -> Column:
    """Return the uncapped percentage of docks occupied, to two decimals; 0 if ``docks`` is 0."""
    percent = try_divide(bikes, docks) * 100
    hundredths = rint(percent * 100)
    # ``round`` converts through a decimal string, which is slow and only matters near a tie.
    is_far_from_tie = F.abs(percent * 100 - hundredths) < 0.49
    return (
        when(docks == 0, 0.0)
        .when(is_far_from_tie & (percent >= 0), hundredths / 100)
        .otherwise(F.round(percent, 2))
    )


def positive_part(change: Column) -> Column:
    """Clamp negative values of ``change`` to 0. Unlike ``greatest``, this preserves nulls."""
    return when(change < 0, 0).otherwise(change)


def is_rebalancing_jump(change: Column, docks: Column) -> Column:
    """Flag hourly changes too large to attribute to riders: at least 8 bikes and half the docks."""
    return (F.abs(change) >= 8) & (2 * F.abs(change) >= docks)
