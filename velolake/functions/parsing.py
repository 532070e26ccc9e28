"""Lenient parsers for feed values: malformed input returns null instead of raising."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from velolake.functions.times import instant_to_utc

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL = r"^\s*(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)\.\d*\s*$"
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ISO_IN_UTC = rf"^\s*{_DATE}({_TIME}Z?)?\s*$"
_ISO_WITH_OFFSET = rf"^\s*{_DATE}{_TIME}(Z|[+-]\d{{2}}(:?\d{{2}})?)\s*$"
_MINUTES_THEN_OFFSET = r"(?<minutes>[T ]\d{2}:\d{2})(?=[Z+-])"


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nested_field(parent: Column, path: str) -> Column:
    """Return the struct field at the dotted ``path``, or null if any parent is null."""
    for name in path.split("."):
        parent = parent[name]
    return parent


def first_element_field(elements: Column, field: str) -> Column:
    """Return ``field`` from the first struct in an array; null for a null or empty array."""
    return get(elements, 0)[field]


def property_lookup(properties: Column, key: str, field: str = "value") -> Column:
    """Return ``field`` from the first entry whose key equals ``key``, or null if none matches.

    Unlike ``filter`` with a lambda, ``array_position`` supports whole-stage codegen.
    """
    position = array_position(properties["key"], key).cast("int")
    return get(properties, position - 1)[field]


def lenient_int(text: Column) -> Column:
    """Parse a signed integer or decimal, truncating toward zero.

    Exponents, malformed input and overflow return null.
    """
    integer_part = regexp_replace(text, _DECIMAL, "${sign}0${whole}")
    return when(text.contains("."), integer_part).otherwise(text).try_cast("int")


def lenient_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, preserving fractional seconds.

    Values without an offset are treated as UTC. Malformed input returns null.
    """
    with_seconds = regexp_replace(text, _MINUTES_THEN_OFFSET, "${minutes}:00")
    return coalesce(
        when(text.rlike(_ISO_IN_UTC), text.try_cast("timestamp_ntz")),
        when(
            text.rlike(_ISO_WITH_OFFSET),
            instant_to_utc(with_seconds.try_cast("timestamp")),
        ),
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value; false for null.

    Spark's parsers stop after the first value, so they would accept ``{} <html>``, while
    ``try_parse_json`` also rejects valid documents with duplicate keys. The text is therefore
    parsed as the first of two array elements, and is valid if the second, a sentinel hash of
    the text, is parsed intact.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    trailing_elements = F.slice(
        from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(array(sentinel))
