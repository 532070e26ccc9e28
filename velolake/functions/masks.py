"""Integer bitmasks for sets of hours within a day: bit 0 is 00:00, bit 23 is 23:00.

When each hour only needs a boolean, packing a day into one row makes every downstream shuffle
and join up to 24 times smaller.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    length,
    lit,
    sequence,
    shiftleft,
    split,
    transform,
    when,
)

from velolake.functions.times import HOURS_OF_DAY, add_hours


def single_hour_mask(hour_of_day: Column) -> Column:
    """Return a mask with only the bit for ``hour_of_day`` set."""
    return call_function("shiftleft", lit(1), hour_of_day)


def hour_mask(time: Column, condition: Column | bool = True) -> Column:
    """Aggregate the hours of rows matching ``condition`` into a mask, ignoring null timestamps."""
    return coalesce(
        bit_or(when(lit(condition), single_hour_mask(F.hour(time)))), lit(0)
    )


def has_hour(mask: Column | str, hour_of_day: Column | int) -> Column:
    """Return whether the bit for ``hour_of_day`` is set in ``mask``."""
    return bit_get(mask, lit(hour_of_day)) == 1


def mask_to_hours(mask: Column | str) -> Column:
    """Return the hours set in ``mask`` as an ascending array."""
    return F.filter(
        sequence(lit(0), lit(HOURS_OF_DAY - 1)), lambda hour: has_hour(mask, hour)
    )


def first_hour(date: Column, mask: Column) -> Column:
    """Return the start of the earliest hour in ``mask`` on ``date``; null if the mask is empty."""
    return last_hour(date, mask.bitwiseAND(-mask))


def last_hour(date: Column, mask: Column) -> Column:
    """Return the start of the latest hour in ``mask`` on ``date``; null if the mask is empty."""
    return add_hours(
        date.cast("timestamp_ntz"), when(mask != 0, length(F.bin(mask)) - 1)
    )


def mask_difference(mask: Column, other: Column) -> Column:
    """Return a mask of the hours set in ``mask`` but not in ``other``."""
    return mask.bitwiseAND(bitwise_not(other))


def consecutive_runs(mask: Column) -> Column:
    """Split ``mask`` into an array with one mask per run of consecutive hours."""
    starts = mask_to_hours(mask_difference(mask, shiftleft(mask, 1)))
    # Adding a run's lowest bit propagates a carry through the run, clearing exactly its bits.
    return transform(
        starts, lambda start: mask_difference(mask, mask + single_hour_mask(start))
    )


def longest_hole(mask: Column) -> Column:
    """Return the longest gap, in hours, between the first and last hours set in ``mask``."""
    return length(array_max(split(btrim(F.bin(mask), lit("0")), "1")))
