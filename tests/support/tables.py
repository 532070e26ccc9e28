"""Builders for small input tables. All stations, readings and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

MONDAY = datetime(2024, 10, 21)
PROCESSING_TIME = datetime(2024, 12, 1)
COUNT_COLUMNS = (
    "nb_bikes",
    "nb_standard_bikes",
    "nb_e_bikes",
    "nb_empty_docks",
    "nb_docks",
)

_TEXT = pa.string()
_REAL = pa.float64()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_RUN_FIELDS = {"district_id": _LONG, "run_ts": _TIME}
_POLL_FIELDS = {
    "poll_id": _LONG,
    **_RUN_FIELDS,
    "fetched_at": _TIME,
    "status": pa.int32(),
    "payload": _TEXT,
}
_PROPERTY = pa.struct({"key": _TEXT, "value": _TEXT, "modified": _TEXT})
SCHEMAS = {
    "bike_polls": _POLL_FIELDS,
    "weather_polls": _POLL_FIELDS,
    "bronze_bike": {
        "id": _TEXT,
        "commonname": _TEXT,
        "lat": _REAL,
        "lon": _REAL,
        "additionalproperties": pa.list_(_PROPERTY),
        **_RUN_FIELDS,
    },
    "bronze_weather": {
        "dt": _LONG,
        "name": _TEXT,
        "main": pa.struct({"temp": _REAL, "humidity": _LONG}),
        "wind": pa.struct({"speed": _REAL}),
        "weather": pa.list_(pa.struct({"main": _TEXT})),
        **_RUN_FIELDS,
    },
    "station_readings": {
        "station_id": _TEXT,
        "station_name": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
        **dict.fromkeys(COUNT_COLUMNS, pa.int32()),
        "observation_time": _TIME,
        "processed_at": _TIME,
    },
    "weather_readings": {
        "observation_time": _TIME,
        "city": _TEXT,
        "temperature_celsius": _REAL,
        "humidity_percent": _LONG,
        "wind_speed_m_s": _REAL,
        "weather_condition": _TEXT,
        "processed_at": _TIME,
    },
    "depots": {
        "depot_id": _LONG,
        "depot_name": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
    },
}


def at(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` after the start of ``MONDAY``."""
    return None if hours is None else MONDAY + timedelta(hours=hours)


def make_reading(
    station: str | None, hours: float | None, bikes: int, docks: int = 20, **overrides
) -> dict:
    """Build a silver station row with consistent counts, then apply column ``overrides``."""
    counts = (bikes - bikes // 3, bikes // 3, docks - bikes, docks)
    return {
        "station_id": station,
        "station_name": "Test Street",
        "latitude": 47.2,
        "longitude": 0.01,
        **dict(zip(COUNT_COLUMNS, (bikes, *counts), strict=True)),
        "observation_time": at(hours),
        "processed_at": at(int(hours or 0) + 1),
        **overrides,
    }


def weather(hours: float | None, condition: str | None = "Clear", **overrides) -> dict:
    """Build a silver weather row with realistic defaults, then apply column ``overrides``."""
    return {
        "observation_time": at(hours),
        "city": "Testville",
        "temperature_celsius": 10.0,
        "humidity_percent": 60,
        "wind_speed_m_s": 3.0,
        "weather_condition": condition,
        "processed_at": at(int(hours or 0) + 1),
        **overrides,
    }


def make_depot(
    depot_id: int, latitude: float | None, longitude: float | None = 0.01
) -> dict:
    """Build a depot row, by default at the same longitude as the stations."""
    return {
        "depot_id": depot_id,
        "depot_name": "Yard",
        "latitude": latitude,
        "longitude": longitude,
    }


def make_poll(
    poll_number: int, payload: str | None, status: int | None = 200, **overrides
) -> dict:
    """Build a poll attempt for district 1's 08:00 run, fetched ``poll_number`` seconds later."""
    return {
        "poll_id": poll_number,
        "district_id": 1,
        "run_ts": at(8),
        "fetched_at": at(8) + timedelta(seconds=poll_number),
        "status": status,
        "payload": payload,
        **overrides,
    }


def make_station_payload(hours: float = 7.5, **bikes_by_station: int) -> str:
    """Build a JSON response payload for the station feed."""
    timestamp = f"{at(hours).isoformat()}Z"
    return json.dumps(
        [
            {
                "id": station,
                "commonName": "Tést Street",
                "lat": 47.2,
                "lon": 0.01,
                "additionalProperties": [
                    {"key": "NbBikes", "value": str(bikes), "modified": timestamp},
                    {"key": "NbDocks", "value": "20", "modified": timestamp},
                ],
            }
            for station, bikes in bikes_by_station.items()
        ]
    )


def weather_document(hours: float = 7.5, condition: str = "Rain") -> str:
    """Build a JSON response payload for the weather feed."""
    epoch_seconds = int((at(hours) - datetime(1970, 1, 1)).total_seconds())
    measurements = {"main": {"temp": 7, "humidity": 80}, "wind": {"speed": 2.5}}
    return json.dumps(
        {
            "dt": epoch_seconds,
            "name": "T",
            "weather": [{"main": condition}],
            **measurements,
        }
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table_name``."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of ``table_name``."""
    schema_ddl = spark.createDataFrame(make_arrow_table(table_name, ())).schema.toDDL()
    return spark.createDataFrame(
        list(rows), schema_ddl.replace("TIMESTAMP", "TIMESTAMP_NTZ")
    )


def write(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def append_data_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
