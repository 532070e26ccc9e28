"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    current_timestamp,
    expr,
    hour,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    weekday,
    when,
    window,
)

RIDER_TIME_ZONE = "Europe/Lisbon"
HOURS_OF_DAY = 24
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)
# Inclusive range of epoch seconds covering the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def timestamp_literal(value: datetime) -> Column:
    """Convert ``value`` to a UTC ``timestamp_ntz`` literal; naive datetimes are treated as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def audit_timestamp(clock: datetime | None = None) -> Column:
    """Return one processing time for all rows in a write: ``clock``, or the query start time."""
    if clock is None:
        return instant_to_utc(current_timestamp())
    return timestamp_literal(clock)


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp_literal(_EPOCH))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    timestamp = timestamp_add("SECOND", seconds, timestamp_literal(_EPOCH))
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp)


def hour_bucket(time: Column, hours: int = 1) -> Column:
    """Floor ``time`` to a multiple of ``hours``. ``date_trunc`` would use the session time zone."""
    remainder_micros = pmod(epoch_micros(time), lit(hours * MICROS_PER_HOUR))
    return time - remainder_micros * expr("INTERVAL 1 MICROSECOND")


def tumbling_hour_window(time: Column) -> Column:
    """Return the one-hour tumbling window of ``time`` as a struct of ``start`` and ``end``.

    Faster than ``hour_bucket`` and ``next_hour`` because ``window`` compiles to integer arithmetic,
    but limited to one per ``select``. ``window`` drops rows with a null timestamp, so the epoch
    is used as a placeholder.
    """
    return when(
        time.isNotNull(), window(coalesce(time, timestamp_literal(_EPOCH)), "1 hour")
    )


def next_hour(time: Column) -> Column:
    """Return the first hour boundary after ``time``."""
    return hour_bucket(time) + expr("INTERVAL 1 HOUR")


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add a whole number of hours, which may be negative, to ``time``."""
    return timestamp_add("HOUR", lit(hours), time)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 HOUR"))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. ``timestamp_diff`` would use the session time zone."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, floored so it is negative whenever ``start`` is later."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def floor_div(micros: Column, divisor: int) -> Column:
    """Floor-divide ``micros`` by ``divisor`` without converting to floating point."""
    return call_function("div", micros - pmod(micros, lit(divisor)), lit(divisor))


def date_of(time: Column) -> Column:
    """Return the calendar date of ``time``."""
    return time.cast("date")


def is_weekend(time: Column) -> Column:
    """Return whether ``time`` falls on a Saturday or a Sunday."""
    return weekday(date_of(time)) >= 5


def day_type(time: Column) -> Column:
    """Classify ``time`` as ``weekend`` or ``weekday``."""
    return when(is_weekend(time), "weekend").otherwise("weekday")


def local_time(time: Column, time_zone: str = RIDER_TIME_ZONE) -> Column:
    """Convert ``time`` from UTC to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), time)


def commute_period(local_timestamp: Column) -> Column:
    """Return ``weekend``, or on weekdays ``am_peak`` (7-9), ``pm_peak`` (16-19) or ``off_peak``."""
    return (
        when(is_weekend(local_timestamp), "weekend")
        .when(hour(local_timestamp).between(7, 9), "am_peak")
        .when(hour(local_timestamp).between(16, 19), "pm_peak")
        .otherwise("off_peak")
    )


def format_compact_timestamp(time: Column) -> Column:
    """Format ``time`` as a compact timestamp, such as ``20241113T080000``."""
    return translate(substring_index(time.cast("string"), ".", 1), " -:", "T")


def format_compact_date(time: Column) -> Column:
    """Format ``time`` as a compact date, such as ``20241113``."""
    return translate(date_of(time).cast("string"), "-", "")
