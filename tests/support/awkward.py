"""Generate a small synthetic dataset of edge cases and deliberately corrupted rows.

It covers ties, nulls, duplicates, counts at the int32 limits, timestamps on hour and day
boundaries, a rapidly fluctuating hub station, co-located stations, and stations at the
antimeridian and near the pole. It spans a daylight saving time transition.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import tables
from tests.support.tables import (
    at,
    make_depot,
    make_poll,
    make_reading,
    make_station_payload,
    weather,
    weather_document,
)

HOURS = 17 * 24
INT32_MAX = 2**31 - 1

COUNT_STRINGS = [
    "0",
    "7",
    "20",
    " 12 ",
    "12.",
    ".5",
    "-3.9",
    "+7",
    "",
    ".",
    "n/a",
    "1e2",
    "1,5",
]
COUNT_STRINGS += ["2147483647.9", "2147483648", "12\n", "٣", "🚲" * 30, None]
TIMESTAMP_STRINGS = [
    "2024-10-22T08:15:30.123456Z",
    "2024-10-22T00:15:30+01:00",
    "2024-10-23T09:59:59",
]
TIMESTAMP_STRINGS += [
    "2024-11-20T10:00:00Z",
    "2024-02-30T08:00:00Z",
    "2024",
    "now",
    "",
    None,
]
EDGE_CASE_PAYLOADS = [
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    '[1, null, {"id": "Z", "dt": 5}]',
    "[[], {}]",
]
EDGE_CASE_PAYLOADS += [
    '{"dt": 1.0, "lat": "47.2", "lon": 3, "main": {"humidity": "5", "temp": 1e1}}'
]
EDGE_CASE_PAYLOADS += [
    "",
    " ",
    "<html>",
    '[{"id": "A"',
    "{} <p>",
    "[1] [2]",
    "1,2",
    "{'a': 1}",
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 5) -> str:
    """Write all seven tables and return the folder's path."""
    rng = random.Random(seed)
    return tables.write(
        folder,
        station_readings=_station_rows(rng),
        weather_readings=_weather_rows(rng),
        bronze_bike=[_station_record(rng) for _ in range(400)],
        bronze_weather=[_weather_record(rng, district_id) for district_id in range(60)],
        bike_polls=_poll_rows(
            rng, [1, 2, 3], lambda hours: make_station_payload(hours, A=3, B=int(hours))
        ),
        weather_polls=_poll_rows(rng, [2, 3, -4], weather_document),
        depots=[
            make_depot(9, 47.204),
            make_depot(4, 47.204),
            make_depot(5, 47.21, -0.01),
            make_depot(-6, -16.5, -179.99),
            make_depot(1, 0.0, 0.0),
            make_depot(2, 47.2, None),
            make_depot(3, 95.0),
        ],
    )


def _station_locations(rng: random.Random) -> dict[str | None, tuple]:
    grid_stations = {
        f"T{i}": (47.2 + rng.randrange(8) * 0.002, rng.randrange(-4, 5) * 0.003)
        for i in range(18)
    }
    colocated_stations = dict.fromkeys(
        ["C1", "C10", "C2", "c3", "Ç4", "C 5", "C😀", "C￮"], (47.205, 0.001)
    )
    return {
        **grid_stations,
        **colocated_stations,
        **dict.fromkeys(["D1", "D2", "D3", "D4"], (47.205001, 0.001)),
        **dict.fromkeys(["E1", "E2", "E3"], (47.21, -0.01)),
        "hub": (47.29, 0.29),
        "east": (-16.5, 179.9995),
        "west": (-16.5, -179.9995),
        "edge": (-16.501, 180.0),
        "polar": (89.9, 10.0),
        "unplaced": (None, 0.02),
        "nowhere": (0.0, 0.0),
        "off globe": (95.0, 0.0),
        "": (47.2, 0.0),
        None: (47.2, 0.0),
    }


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    for row in rows:
        for column in row:
            if column != "processed_at" and rng.random() < 0.01:
                row[column] = None
        row["processed_at"] += timedelta(hours=rng.choice([0] * 30 + [-3, 50, 24 * 31]))
    reprocessed_rows = [
        {**row, "processed_at": at(HOURS)} for row in rng.sample(rows, len(rows) // 20)
    ]
    rows += reprocessed_rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def _station_rows(rng: random.Random) -> list[dict]:
    rows = []
    for station, (latitude, longitude) in _station_locations(rng).items():
        location = {"latitude": latitude, "longitude": longitude}
        docks = rng.choice([1, 2, 4, 6, 9, 16, 32])
        bikes = docks // 2
        offline_until = 0
        stuck_until = 0
        for hour in range(HOURS):
            if rng.random() < 0.04:
                offline_until = hour + rng.choice([1, 1, 2, 2, 3, 6, 7, 23, 50])
            if rng.random() < 0.004:
                stuck_until = hour + 30
            num_readings = 12 if station == "hub" else rng.choice([1, 1, 1, 2, 3])
            for _ in range(num_readings if hour >= offline_until else 0):
                if hour >= stuck_until:
                    bikes = min(
                        max(bikes + rng.choice([-16, -2, -1, 0, 1, 2, 16]), 0), docks
                    )
                hour_fraction = rng.choice(
                    [0, 0.5, 1 - 1 / 3.6e9, rng.random(), rng.random()]
                )
                overrides = rng.choice(
                    [{}] * 80
                    + [
                        {"station_name": " test street"},
                        {"nb_empty_docks": 0},
                        {"nb_bikes": -1},
                    ]
                    + [
                        {"nb_bikes": 0, "nb_docks": 0},
                        {"nb_docks": 0},
                        {"nb_docks": -docks},
                    ]
                    + [{"nb_empty_docks": 2}] * 15
                )
                rows.append(
                    make_reading(
                        station, hour + hour_fraction, bikes, docks, **location
                    )
                    | overrides
                )
    rows = _corrupt_rows(rng, rows)
    for hour in range(40):
        extreme_counts = {
            name: rng.choice([INT32_MAX, -INT32_MAX - 1])
            for name in tables.COUNT_COLUMNS
        }
        rows.append(make_reading("overflow", hour, 1, latitude=None) | extreme_counts)
    rows.append(make_reading("T1", 5, 0, observation_time=datetime(2001, 1, 1, 0, 10)))
    rows.append(
        make_reading("T2", 5, 0, observation_time=datetime(1969, 12, 31, 23, 10))
    )
    rows.append(make_reading("T3", 5, 0, observation_time=datetime(2024, 3, 10, 2, 30)))
    for hour, docks in enumerate([8] * 30 + [9] * 23 + [8] * 24 + [12] * 24):
        rows.append(make_reading("resized", hour, hour % 9, docks, latitude=None))
    return [*rows, make_reading("timeless", None, 3), {"processed_at": at(1)}]


def _weather_rows(rng: random.Random) -> list[dict]:
    rows, condition = [], "Clear"
    for hour in (hour for hour in range(HOURS) if hour % 50 < 45):
        if rng.random() < 0.25:
            condition = rng.choice(
                ["Clear", "Clouds", "Fog", "Rain", "Snow", "rain", None]
            )
        for _ in range(rng.randrange(1, 5)):
            measurements = {
                "city": rng.choice(["Testville", "TESTVILLE"]),
                "temperature_celsius": rng.choice(
                    [-0.5, 0.0, 5.0, 9.5, 20.0, 60.0, 283.15]
                ),
                "humidity_percent": rng.choice([0, 60, 100, 255]),
                "wind_speed_m_s": rng.choice([-1.0, 0.0, 2.0, 3.3, 7.1, 75.0]),
            }
            rows.append(
                weather(
                    hour + rng.choice([0, 0.5, rng.random()]), condition, **measurements
                )
            )
    return _corrupt_rows(rng, rows)


def _station_record(rng: random.Random) -> dict:
    keys = [
        "NbBikes",
        "NbBikes",
        "NbStandardBikes",
        "NbEBikes",
        "NbEmptyDocks",
        "NbDocks",
    ]
    properties = [
        {
            "key": key,
            "value": rng.choice(COUNT_STRINGS),
            "modified": rng.choice(TIMESTAMP_STRINGS),
        }
        for key in rng.choices([*keys, "nbbikes", None], k=rng.randrange(10))
    ]
    return {
        "id": rng.choice(["T1", "T2", "hub", "new", None]),
        "commonname": rng.choice(["Test Street", " Test", None]),
        "lat": rng.choice([47.2, None]),
        "lon": 0.01,
        "additionalproperties": rng.choice(
            [properties, properties, [None, *properties], None]
        ),
        "district_id": 1,
        "run_ts": at(40),
    }


def _weather_record(rng: random.Random, district_id: int) -> dict:
    return {
        "dt": rng.choice([1729989000, 1729992600, 0, -1, None]),
        "name": rng.choice(["Testville", " testville", None]),
        "main": rng.choice([{"temp": 283.1, "humidity": None}, {"humidity": 3}, None]),
        "wind": rng.choice([{"speed": 2.0}, {}, None]),
        "weather": rng.choice(
            [[{"main": "Rain"}, {"main": "Mist"}], [None], [{}], [], None]
        ),
        "district_id": district_id,
        "run_ts": at(40),
    }


def _poll_rows(rng: random.Random, district_ids: list[int], make_payload) -> list[dict]:
    rows = []
    for poll_id in range(90):
        hours = rng.choice([20, 21, 21.25, 22, 25, 26, 27, 30])
        valid_payload = make_payload(hours - rng.choice([0.25, 0.5]))
        indented_payload = json.dumps(
            json.loads(valid_payload), indent=1, ensure_ascii=False
        )
        payloads = [
            valid_payload,
            indented_payload.replace("\n", "\r\n"),
            EDGE_CASE_PAYLOADS[poll_id % len(EDGE_CASE_PAYLOADS)],
        ]
        run_fields = {"district_id": rng.choice(district_ids), "run_ts": at(hours)}
        status = rng.choice([200] * 6 + [399, 400, 503, None])
        fetched_at = at(hours + rng.choice([0.1, 0.2, 3]))
        rows.append(
            make_poll(
                poll_id,
                rng.choice(payloads),
                status,
                fetched_at=fetched_at,
                **run_fields,
            )
        )
    for poll_id, payload in enumerate(EDGE_CASE_PAYLOADS, start=100):
        rows.append(make_poll(poll_id, payload, district_id=poll_id, run_ts=at(25)))
    return rows
