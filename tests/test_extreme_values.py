"""Test synthetic values that are valid for their column type but far outside realistic ranges."""

import math
from datetime import datetime

from tests.support import tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_poll, make_reading
from velolake.quality import drift
from velolake.quality.queries import payload_schema_drift
from velolake.rebalancing.queries import rebalancing_pairs
from velolake.spatial.queries import spatial_turnover_heatmap


def test_pairs_stations_with_extreme_timestamps(spark, tmp_path):
    timestamps = [datetime(1500, 3, 1, 5), datetime(9999, 12, 30, 23)]
    rows = [
        make_reading(station, 1, bikes, observation_time=timestamp)
        for station, bikes in {"full": 20, "empty": 0}.items()
        for timestamp in timestamps
    ]
    pairs_df = rebalancing_pairs(spark, tables.write(tmp_path, station_readings=rows))
    assert collect_sorted_rows(pairs_df) == [
        (timestamp, "full", "empty", 0, 10) for timestamp in timestamps
    ]


def test_profiles_duplicate_and_unencodable_json_keys(spark, tmp_path):
    polls = [make_poll(1, r'{"\ud800": 1, "a": 1.0, "a": 2.0}')]
    fields_df = payload_schema_drift(
        spark, tables.write(tmp_path, bike_polls=polls, weather_polls=[])
    )
    assert collect_sorted_rows(fields_df, "json_path", "occurrences") == [
        ("$", 1),
        (r"$.\ud800", 1),
        ("$.a", 2),
    ]


def test_profiles_deeply_nested_payloads_without_python_fallback(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drift, "_fields", None)
    polls = [make_poll(1, "[" * 12 + '7, 7.0, 7e0, -0, "7", null, true, {}' + "]" * 12)]
    fields_df = payload_schema_drift(
        spark, tables.write(tmp_path, bike_polls=polls, weather_polls=[])
    )
    deepest_df = fields_df.filter(fields_df.json_path == "$" + "[]" * 12)
    expected = {
        "integer": 2,
        "decimal": 2,
        "string": 1,
        "null": 1,
        "boolean": 1,
        "object": 1,
    }
    assert dict(collect_sorted_rows(deepest_df, "json_type", "occurrences")) == expected


def test_integer_exceeding_64_bits_is_profiled_as_integer(spark, tmp_path):
    polls = [make_poll(1, "9" * 30)]
    fields_df = payload_schema_drift(
        spark, tables.write(tmp_path, bike_polls=polls, weather_polls=[])
    )
    assert collect_sorted_rows(fields_df, "json_path", "json_type") == [
        ("$", "integer")
    ]


def test_non_finite_coordinate_maps_to_null_cell(spark, tmp_path):
    rows = [
        make_reading(str(value), 1, 5, latitude=value)
        for value in (math.nan, math.inf, -math.inf)
    ]
    cells_df = spatial_turnover_heatmap(
        spark, tables.write(tmp_path, station_readings=rows)
    )
    assert collect_sorted_rows(cells_df, "lat_cell", "lon_cell", "stations") == [
        (None, 1, 3)
    ]
