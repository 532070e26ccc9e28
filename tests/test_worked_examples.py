"""Check the main reports against hand-calculated results on a small synthetic dataset.

Station A has two rows with the same timestamp, two in the same hour, and a gap. B has a null bike
count, a closed hour (zero docks) and a null e-bike count. One row has a null station ID and one a
null timestamp. The weather data has a timestamp tie in hour 2 and no reading in hour 5.
"""

import pytest

from tests.support import tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, make_poll, make_reading, weather
from velolake.catalog import get_named_queries

SECOND = 1 / 3_600
WEST = {"longitude": -0.000001, "station_name": "West"}

READINGS = [
    make_reading("A", 1.5, 9),
    make_reading("A", 1.5, 12),
    make_reading("A", 2, 3),
    make_reading("A", 3 - SECOND, 6),
    make_reading("A", 3, 0),
    make_reading("A", 5, 24, docks=24),
    make_reading("B", 1, 10, docks=10, **WEST),
    make_reading("B", 2, 10, docks=10, nb_e_bikes=None, **WEST),
    make_reading("B", 3, 1, docks=10, nb_bikes=None, **WEST),
    make_reading("B", 0, 0, docks=0, **WEST),
    make_reading("B", None, 5, docks=10, **WEST),
    make_reading(None, 1, 4),
]
WEATHER_REPORTS = [
    weather(1, "Clear"),
    weather(2.5, "Clouds"),
    weather(2.5, "Rain"),
    weather(3, "rain"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **table_overrides) -> list[tuple]:
        input_tables = {
            "station_readings": READINGS,
            "weather_readings": WEATHER_REPORTS,
            **table_overrides,
        }
        return collect_sorted_rows(
            get_named_queries()[query_name](
                spark, tables.write(tmp_path, **input_tables)
            ),
            *columns,
        )

    return run_query


def test_hourly_flow(run):
    null_flow = (None,) * 6
    assert run("station_hourly_flow") == [
        ("A", at(1), 12, *null_flow),
        ("A", at(2), 6, -6, 6, 0, 6, 2, 4),
        ("A", at(3), 0, -6, 6, 0, 6, 2, 4),
        ("A", at(5), 24, *null_flow),
        ("B", at(1), 10, *null_flow),
        ("B", at(2), 10, 0, 0, 0, 0, None, 0),
    ]


def test_demand_by_weather(run):
    assert run("weather_demand_impact") == [
        (None, "unknown", 1, 100.0, 0, 0, None),
        ("Clear", "fair", 2, 80.0, 0, 0, None),
        ("Rain", "adverse", 2, 65.0, 2, 6, 3.0),
        ("rain", "fair", 1, 0.0, 1, 6, 6.0),
    ]


def test_stress_hotspots(run):
    assert run("station_stress_hotspots") == [
        ("A", "Test Street", 47.2, 0.01, 4, 1, 1, 0.5, "watch"),
        ("B", "West", 47.2, -0.000001, 2, 0, 2, 1.0, "collect"),
    ]


def test_ebike_mix(run):
    assert run("ebike_weather_mix") == [
        ("adverse", 2, 4, 2, 4, 2 / 6, 2 / 6),
        ("fair", 7, 15, 2, 4, 7 / 22, 2 / 6),
        ("unknown", 8, 16, 0, 0, 8 / 24, None),
    ]


def test_turnover_heatmap(run):
    assert run("spatial_turnover_heatmap") == [
        (4720, -1, 1, 1, 1, 100.0, 0, 0, None),
        (4720, -1, 2, 1, 1, 100.0, 0, 0, 0.0),
        (4720, 1, 1, 1, 1, 60.0, 0, 0, None),
        (4720, 1, 2, 1, 1, 30.0, -6, 6, 0.25),
        (4720, 1, 3, 1, 1, 0.0, -6, 6, 0.25),
        (4720, 1, 5, 1, 1, 100.0, 0, 0, None),
    ]


def test_fact_with_stations(run):
    columns = (
        "station_id",
        "join_hour",
        "utilization_pct",
        "is_station_full",
        "total_docks",
    )
    assert run("join_fact_station", *columns) == [
        (None, at(1), 20.0, False, None),
        ("A", at(1), 60.0, False, 24),
        ("A", at(2), 30.0, False, 24),
        ("A", at(3), 0.0, False, 24),
        ("A", at(5), 100.0, True, 24),
        ("B", None, 50.0, False, 10),
        ("B", at(0), 0.0, True, 10),
        ("B", at(1), 100.0, True, 10),
        ("B", at(2), 100.0, True, 10),
        ("B", at(3), None, False, 10),
    ]


def test_fact_with_weather(run):
    assert run("join_fact_weather", "join_hour", "weather_condition") == [
        (None, None),
        (at(0), None),
        *[(at(1), "Clear")] * 3,
        *[(at(2), "Rain")] * 2,
        *[(at(3), "rain")] * 2,
        (at(5), None),
    ]


def test_fact_with_station_history(run):
    columns = ("station_id", "join_hour", "version", "total_docks")
    assert run("join_fact_station_history", *columns) == [
        (None, at(1), None, None),
        *(("A", at(hour), 1, 20) for hour in (1, 2, 3)),
        ("A", at(5), 2, 24),
        ("B", None, None, None),
        ("B", at(0), 1, 0),
        *(("B", at(hour), 2, 10) for hour in (1, 2, 3)),
    ]


def test_published_station_hours(run):
    assert run(
        "publish_station_hours", "station_id", "join_hour", "nb_bikes", "state"
    ) == [
        ("A", at(1), 12, None),
        ("A", at(2), 6, None),
        ("A", at(3), 0, "empty"),
        ("A", at(5), 24, "full"),
        ("B", at(1), 10, "full"),
        ("B", at(2), 10, "full"),
    ]


def test_station_validation(run):
    rows = [
        make_reading(
            "on time", 1, 20, processed_at=at(1), latitude=90.0, longitude=-180.0
        ),
        make_reading("a month late", 1, 0, processed_at=at(721)),
        make_reading("early", 1 + SECOND, 5, processed_at=at(1), nb_empty_docks=16),
        make_reading(
            "late", 1 - SECOND, 5, processed_at=at(721), latitude=0.0, longitude=0.0
        ),
        *[make_reading("", None, 5, nb_bikes=None, nb_e_bikes=-1)] * 2,
        make_reading("mixed", 1, 5, nb_e_bikes=2),
    ]
    assert run(
        "validate_station_readings", "station_id", "reasons", station_readings=rows
    ) == [
        *[("", "no_station,no_time,missing_count,negative_count")] * 2,
        ("early", "future_time,over_capacity"),
        ("late", "ancient_time,bad_position"),
        ("mixed", "type_mismatch"),
    ]


def test_weather_validation(run):
    # The median for hour 1 is 11, so 21 is just within tolerance and 0.5 is an outlier.
    rows = [
        weather(1, temperature_celsius=temperature)
        for temperature in (0.5, 10.0, 12.0, 21.0)
    ]
    rows += [
        weather(2, temperature_celsius=60.0, humidity_percent=100, wind_speed_m_s=75.0),
        weather(3, "rain", humidity_percent=101, wind_speed_m_s=-1.0),
        weather(None, None, temperature_celsius=283.0),
    ]
    columns = ("temperature_celsius", "reasons")
    assert run("validate_weather_readings", *columns, weather_readings=rows) == [
        (0.5, "stray_temperature"),
        (10.0, "bad_humidity,bad_wind,odd_condition"),
        (283.0, "no_time,missing_value,bad_temperature"),
    ]


def test_station_repairs(run):
    rows = [
        make_reading("A", 0, 1, nb_docks=None),
        make_reading("A", 1, 2, docks=30),
        make_reading("A", 1, 3, docks=24),
        make_reading("A", 1, 4, station_name=None, latitude=0.0, longitude=0.0),
        make_reading(None, 99, 5, nb_docks=None, nb_bikes=None),
        make_reading("A", None, 6, nb_docks=None, nb_standard_bikes=7, nb_e_bikes=None),
    ]
    columns = ("nb_bikes", "station_id", "latitude", "nb_docks", "repairs")
    assert run("repair_station_readings", *columns, station_readings=rows) == [
        (1, "A", 47.2, None, ""),
        (2, "A", 47.2, 30, ""),
        (3, "A", 47.2, 24, ""),
        (4, "A", 47.2, 20, "name,position"),
        (5, "A", 47.2, 24, "id,docks,count"),
        (6, "A", 47.2, None, ""),
    ]


def test_poll_reliability(run):
    polls = [
        make_poll(2, "[]"),
        make_poll(3, None, status=None, district_id=2),
        make_poll(10, "[]", status=399, district_id=2),
        make_poll(4, "[", district_id=3),
        make_poll(5, "[]", status=400, district_id=3),
    ]
    actual = run("poll_reliability", bike_polls=polls, weather_polls=[])
    assert actual == [("bike", at(0).date(), 3, 1, 1, 1, 2, 1, 6.0, 10)]


def test_clock_faults(run):
    event_and_load_hours = [(3, 1), (2, 2), (None, 3), (4, 724), (4, 725)]
    rows = [
        make_reading("A", event_hour, 1, processed_at=at(load_hour))
        for event_hour, load_hour in event_and_load_hours
    ]
    assert run("terminal_clock_faults", station_readings=rows) == [
        ("A", "ahead", 1, at(1), at(1), 2 * 3_600, 0.25, False),
        ("A", "reset", 1, at(725), at(725), 721 * 3_600, 0.25, True),
    ]


def test_consensus_weather(run):
    rows = [
        weather(1, "Clear", temperature_celsius=8.0),
        weather(1.5, " rain", temperature_celsius=285.15),
        weather(2, None),
        weather(3, "Fog", temperature_celsius=14.0),
        weather(11, "Snow"),
    ]
    assert run("consensus_hourly_weather", weather_readings=rows) == [
        (at(1), pytest.approx(10), "Rain", 3.0, 2),
        (at(2), pytest.approx(12), "Rain", 3.0, 0),
        (at(3), 14.0, "Fog", 3.0, 1),
        (at(11), 10.0, "Snow", 3.0, 1),
    ]


def test_resize_effects(run):
    # The first two capacities each have 24 valid hours; the third has only 23 and is excluded.
    rows = [make_reading("A", hour, 2 * (hour % 2)) for hour in range(24)]
    rows += [make_reading("A", hour, 9, docks=30) for hour in [*range(30, 54), 53]]
    rows += [make_reading("A", hour, 9, docks=40) for hour in range(60, 83)]
    rows += [make_reading("A", 83, 9, docks=40, nb_bikes=None)]
    actual = run("station_resize_effects", station_readings=rows)
    assert actual == [("A", at(30), 20, 30, 24, 24, 0.5, 0.0, 2.0, 0.0)]


def test_starvation_spillover(run):
    # A has 6, 1 and 3 departures at 09:00 on three days. An hour earlier, a station 300 m away was
    # empty on day 1, and one 301 m away on day 2. Day 4 has no flow value.
    rows = [make_reading("A", 8 + 24 * day, 10) for day in range(3)]
    rows += [
        make_reading("A", 9 + 24 * day, bikes) for day, bikes in enumerate([4, 9, 7, 1])
    ]
    rows += [
        make_reading("near", hour, 0, latitude=47.202698) for hour in (8, 8, 80, None)
    ]
    rows += [make_reading("far", 32, 0, latitude=47.197293)]
    assert run("starvation_spillover", station_readings=rows) == [("A", 1, 6, 2.0, 3.0)]
