"""Explicit schemas. Skipping schema inference prevents type drift and an extra scan of the files."""

POLLS = (
    "poll_id bigint, district_id bigint, run_ts timestamp_ntz, fetched_at timestamp_ntz, "
    "status int, payload string"
)

# The JSON fields that the lake uses, named exactly as in the source feeds.
BIKE_RECORD = (
    "id string, commonName string, lat double, lon double, "
    "additionalProperties array<struct<key: string, value: string, modified: string>>"
)
WEATHER_RECORD = (
    "dt bigint, name string, main struct<temp: double, humidity: bigint>, "
    "wind struct<speed: double>, weather array<struct<main: string>>"
)

SILVER_BIKE = (
    "station_id string, station_name string, latitude double, longitude double, nb_bikes int, "
    "nb_standard_bikes int, nb_e_bikes int, nb_empty_docks int, nb_docks int, "
    "observation_time timestamp_ntz, processed_at timestamp_ntz"
)
SILVER_WEATHER = (
    "observation_time timestamp_ntz, city string, temperature_celsius double, "
    "humidity_percent bigint, wind_speed_m_s double, weather_condition string, "
    "processed_at timestamp_ntz"
)

DEPOTS = "depot_id bigint, depot_name string, latitude double, longitude double"

DIM_STATION = "station_id string, station_name string, latitude double, longitude double, total_docks int"
DIM_WEATHER = (
    "join_hour timestamp_ntz, temperature_celsius double, weather_condition string, "
    "wind_speed_m_s double"
)
FACT_STATION_STATUS = (
    "station_id string, join_hour timestamp_ntz, exact_observation_time timestamp_ntz, "
    "total_bikes int, nb_standard_bikes int, nb_e_bikes int, nb_empty_docks int, "
    "utilization_pct double, is_station_empty boolean, is_station_full boolean, "
    "gold_loaded_at timestamp_ntz"
)
