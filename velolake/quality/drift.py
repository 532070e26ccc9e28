"""Schema drift detection: infer field paths and types from raw feed payloads."""

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    when,
)

from velolake.functions.parsing import is_json
from velolake.plans.landing import FIRST_ERROR_STATUS
from velolake.quality.feeds import union_feeds
from velolake.session import materialize, repartition_by_keys

_ATTEMPT_KEYS = ("feed", "poll_id", "run_ts")
_FIELD_KEYS = ("json_path", "json_type")
_LEVELS_PER_PASS = 5

# VARIANT converts integers wider than 64 bits to decimals and loses unpaired surrogates in keys.
_VARIANT_UNSUPPORTED_PATTERN = (
    r'(?<![\d.])\d{19}|\\u[dD][89a-fA-F](?:[^"\\]++|\\.)*+"\s*:'
)

# Objects are decoded as tuples of key-value pairs to preserve duplicate keys.
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "decimal",
}


def profile_payload_fields(
    bike_polls: DataFrame, weather_polls: DataFrame
) -> DataFrame:
    """Count each JSON path and type in accepted responses, with its first and last run.

    Payloads are parsed as VARIANT and expanded level by level, to any depth. Only the rare ones
    that VARIANT cannot represent exactly, such as those with duplicate keys, fall back to Python.
    """
    payload = col("payload")
    polls = union_feeds(
        bike_polls, weather_polls, "poll_id", "run_ts", "status", "payload"
    )
    # The per-payload aggregation reuses this partitioning, avoiding another shuffle.
    pending = (
        repartition_by_keys(polls, "poll_id")
        .filter((col("status") < FIRST_ERROR_STATUS) & is_json(payload))
        .withColumn(
            "value",
            when(~payload.rlike(_VARIANT_UNSUPPORTED_PATTERN), try_parse_json(payload)),
        )
        .select(
            *_ATTEMPT_KEYS,
            when(isnull("value"), payload).alias("unparsed"),
            inline(array(_field_struct(lit("$"), value=col("value")))),
        )
    )
    passes = []
    while not passes or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_json_level(pending)
        keys = [*_ATTEMPT_KEYS, "unparsed", *_FIELD_KEYS]
        pass_counts = pending.groupBy(keys).agg(
            count("*").alias("found"), collect_list("value").alias("deeper")
        )
        passes.append(materialize(pass_counts))
        pending = passes[-1].select(*keys, explode("deeper").alias("value"))

    typed_counts = (
        df.filter("json_type IS NOT NULL").drop("unparsed", "deeper") for df in passes
    )
    counts = reduce(DataFrame.union, typed_counts)
    unparsed = (
        passes[0].filter("unparsed IS NOT NULL").select(*_ATTEMPT_KEYS, "unparsed")
    )
    return (
        counts.union(unparsed.mapInArrow(_count_fields, counts.schema))
        .groupBy("feed", *_FIELD_KEYS)
        .agg(
            F.sum("found").alias("occurrences"),
            count_distinct("poll_id").alias("payloads"),
            F.min("run_ts").alias("first_run"),
            F.max("run_ts").alias("last_run"),
        )
    )


def _field_struct(
    path: Column, kind: Column | None = None, value: Column | None = None
) -> Column:
    """Build a field struct with either a resolved type or a ``value`` still to be expanded."""
    return struct(
        path.alias("json_path"),
        lit(kind).cast("string").alias("json_type"),
        lit(value).cast("variant").alias("value"),
    )


def _expand_json_level(rows: DataFrame) -> DataFrame:
    """Resolve the type of each non-null ``value`` and add a row per member or array element."""
    path, value = col("json_path"), col("value")
    members = col("members")
    elements = col("elements")
    scalar_type = col("scalar")
    is_scalar = members.isNull() & elements.isNull()
    json_type = (
        when(value.isNull(), col("json_type"))
        .when(members.isNotNull(), "object")
        .when(elements.isNotNull(), "array")
        .when(scalar_type == "VOID", "null")
        .when(scalar_type == "BIGINT", "integer")
        .when(scalar_type.isin("STRING", "BOOLEAN"), lower(scalar_type))
        .otherwise("decimal")
    )
    children = coalesce(
        transform(
            members,
            lambda entry: _field_struct(
                concat_ws(".", path, entry.key), value=entry.value
            ),
        ),
        transform(
            elements,
            lambda element: _field_struct(concat(path, lit("[]")), value=element),
        ),
        array(),
    )
    return (
        rows.withColumn("members", map_entries(value.try_cast("map<string, variant>")))
        .withColumn("elements", value.try_cast("array<variant>"))
        .withColumn("scalar", when(is_scalar, schema_of_variant(value)))
        .select(
            *_ATTEMPT_KEYS,
            "unparsed",
            inline(array_prepend(children, _field_struct(path, json_type))),
        )
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, payload in enumerate(batch["unparsed"].to_pylist()):
            counts = Counter(_fields(payload))
            attempt_keys = batch.select(_ATTEMPT_KEYS).take([row_index] * len(counts))
            columns = [
                *attempt_keys.columns,
                *zip(*counts, strict=True),
                list(counts.values()),
            ]
            yield pa.record_batch(columns, [*_ATTEMPT_KEYS, *_FIELD_KEYS, "found"])


def _fields(payload: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value in a JSON document."""
    stack = [("$", json.loads(payload, object_pairs_hook=tuple, parse_int=lambda _: 0))]
    while stack:
        path, value = stack.pop()
        # Keys may contain unpaired surrogates, which UTF-8 cannot encode, so keep them escaped.
        yield path.encode(errors="backslashreplace").decode(), _JSON_TYPES[type(value)]
        if type(value) is list:
            stack += [(f"{path}[]", element) for element in value]
        elif type(value) is tuple:
            stack += [(f"{path}.{key}", member) for key, member in value]
