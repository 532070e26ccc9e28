"""Edge-case tests for column expressions, with ANSI mode on and off."""

from datetime import UTC, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from velolake.functions import geo, parsing, stock, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Return a helper that asserts a column function maps each input in ``cases`` to its expected value."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, schema: str, cases: dict | list) -> None:
        pairs = list(cases.items() if isinstance(cases, dict) else cases)
        rows = [
            inputs if isinstance(inputs, tuple) else (inputs,) for inputs, _ in pairs
        ]
        df = session.createDataFrame(rows, schema)
        actual = df.select(column_fn(*map(col, df.columns))).collect()
        assert [
            (inputs, value) for (inputs, _), (value,) in zip(pairs, actual, strict=True)
        ] == pairs

    return assert_cases


def test_lenient_int_truncates_toward_zero_and_nulls_invalid_input(check):
    valid = {
        "12": 12,
        " 12 ": 12,
        "12.": 12,
        "12.7": 12,
        "+7": 7,
        "-3.9": -3,
        ".5": 0,
        "-.5": 0,
    }
    limits = {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "0000000000012.5": 12}
    invalid = [
        "",
        ".",
        "+",
        "n/a",
        "1e2",
        "1.5e2",
        "1,5",
        "1.2.3",
        "0x1",
        "12L",
        "2147483648",
        None,
    ]
    check(parsing.lenient_int, "text string", valid | limits | dict.fromkeys(invalid))


def test_iso_timestamps_are_parsed_as_utc(check):
    valid = {
        "2024-01-01T08:15:30.123Z": datetime(2024, 1, 1, 8, 15, 30, 123_000),
        "2024-01-01T09:15:30+01:00": datetime(2024, 1, 1, 8, 15, 30),
        "2024-01-01T00:15-0130": datetime(2024, 1, 1, 1, 45),
        "2024-01-01T08:15Z": datetime(2024, 1, 1, 8, 15),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01": datetime(2024, 1, 1),
    }
    invalid = [
        "2024-13-45T25:61:00Z",
        "2024",
        "08:15",
        "now",
        "2024-01-01T08:15:30 CET",
        "",
        None,
    ]
    check(parsing.lenient_timestamp, "text string", valid | dict.fromkeys(invalid))


def test_is_json_accepts_only_one_complete_value(check):
    valid = [
        "[]",
        "{}",
        "null",
        " 7 ",
        '"text"',
        '{"a": 1, "a": 2}',
        '[\n{"a": "\\u00e9"}\n]',
    ]
    # Intentionally malformed JSON.
    invalid = [
        "",
        "[1,]",
        '[{"a":',
        "{} <p>",
        "[1] [2]",
        "1,2",
        "1]",
        "{'a': 1}",
        "[NaN]",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, '"a\nb"'], False)
    check(parsing.is_json, "text string", cases)


def test_property_lookup_returns_first_exact_key_match(check):
    cases = [
        (
            [("nbbikes", "1"), None, (None, "2"), ("NbBikes", "4"), ("NbBikes", "9")],
            "4",
        ),
        ([("NbBikes", None), ("NbBikes", "9")], None),
        ([("NbDocks", "3")], None),
        ([], None),
        (None, None),
    ]
    schema = "properties array<struct<key: string, value: string>>"
    check(
        lambda properties: parsing.property_lookup(properties, "NbBikes"), schema, cases
    )


def test_utilization_and_flags(check):
    def build_metrics(bikes, docks):
        flags = stock.is_empty(bikes), stock.is_full(bikes, docks)
        return struct(stock.utilization_pct(bikes, docks), *flags)

    cases = {
        (2, 3): (66.67, False, False),
        (1, 32): (3.13, False, False),
        (-1, 32): (-3.13, False, False),
        (0, 20): (0.0, True, False),
        (20, 20): (100.0, False, True),
        (22, 20): (110.0, False, False),
        (0, 0): (0.0, True, True),
        (None, 0): (0.0, False, False),
        (0, None): (None, True, False),
        (None, None): (None, False, False),
    }
    check(build_metrics, "bikes int, docks int", cases)


def test_epoch_to_timestamp_keeps_repeated_dst_hours_distinct(check):
    cases = {
        1729989000: datetime(2024, 10, 27, 0, 30),
        1729992600: datetime(2024, 10, 27, 1, 30),
        2**63 - 1: None,
        None: None,
    }
    check(times.epoch_to_timestamp, "seconds bigint", cases)


def test_hour_bucket_floors_and_preserves_nulls(check):
    cases = {
        datetime(2024, 1, 1, 8, 59, 59, 999_999): datetime(2024, 1, 1, 8),
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 10): datetime(1969, 12, 31, 23),
        None: None,
    }
    check(times.hour_bucket, "time timestamp_ntz", cases)


def test_seconds_between_floors(check):
    start = datetime(2024, 3, 10, 1)
    offsets = {-0.001: -1, 0.999: 0, 7200.5: 7200}
    cases = {
        (start, start + timedelta(seconds=offset)): expected
        for offset, expected in offsets.items()
    }
    check(times.seconds_between, "start timestamp_ntz, end timestamp_ntz", cases)


def test_map_cell_is_exact_at_cell_boundaries(check):
    cases = {0.29: 29, 0.0099994: 0, 0.0099996: 1, -0.000001: -1, -0.01: -1, None: None}
    check(geo.map_cell, "degrees double", cases)


def test_spark_and_numpy_distances_match(check):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111_195,
        (0.0, 179.9995, 0.0, -179.9995): 111,
        (90.0, 0.0, -90.0, 50.0): 20_015_087,
    }
    check(
        geo.distance_m, "lat_a double, lon_a double, lat_b double, lon_b double", cases
    )
    coords = np.array(list(cases))
    assert list(geo.distance_matrix(coords[:, :2], coords[:, 2:]).diagonal()) == list(
        cases.values()
    )


def test_audit_timestamp_is_utc_and_constant_across_rows(spark):
    tz_aware_time = datetime(2024, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    timestamps_df = spark.range(100).select(
        times.audit_timestamp(tz_aware_time), times.audit_timestamp()
    )
    ((explicit_ts, current_ts),) = timestamps_df.distinct().collect()
    assert explicit_ts == datetime(2024, 6, 1, 10)
    assert abs(current_ts.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


def test_multiple_hour_buckets_work_in_one_select(check):
    def build_hour_bounds(start, end):
        return struct(
            times.hour_bucket(start), times.hour_bucket(end), times.next_hour(end)
        )

    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    noon = datetime(2024, 10, 27, 12)
    cases = {
        (before_1970, noon): (
            datetime(1969, 12, 31, 23),
            noon,
            noon + timedelta(hours=1),
        ),
        (noon, None): (noon, None, None),
    }
    check(build_hour_bounds, "start timestamp_ntz, end timestamp_ntz", cases)
