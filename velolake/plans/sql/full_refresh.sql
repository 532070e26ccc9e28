WITH stations AS (
    SELECT *, date_trunc('hour', observation_time) AS join_hour,
           row_number() OVER (
               ORDER BY observation_time DESC, station_name DESC, latitude DESC, longitude DESC,
                        nb_bikes DESC, nb_standard_bikes DESC, nb_e_bikes DESC,
                        nb_empty_docks DESC, nb_docks DESC
           ) AS age
    FROM flat_stations
    WHERE origin = 'polls'
), hourly AS (
    SELECT * FROM stations QUALIFY age = min(age) OVER (PARTITION BY station_id, join_hour)
), newest AS (
    SELECT * FROM stations QUALIFY age = min(age) OVER (PARTITION BY station_id)
), weather AS (
    SELECT *, date_trunc('hour', make_timestamp(dt * 1000000)) AS join_hour
    FROM landed_weather
    QUALIFY row_number() OVER (
        PARTITION BY join_hour
        ORDER BY dt DESC, name DESC, temp DESC, humidity DESC, speed DESC, weather_condition DESC
    ) = 1
)
SELECT hourly.station_id, hourly.join_hour, hourly.observation_time AS exact_observation_time,
       hourly.nb_bikes AS total_bikes, hourly.nb_standard_bikes, hourly.nb_e_bikes,
       hourly.nb_empty_docks,
       if(hourly.nb_docks = 0, 0, round(total_bikes / hourly.nb_docks * 100, 2)) AS utilization_pct,
       coalesce(total_bikes = 0, false) AS is_station_empty,
       coalesce(total_bikes = hourly.nb_docks, false) AS is_station_full,
       newest.station_name, newest.latitude, newest.longitude, newest.nb_docks AS total_docks,
       temp AS temperature_celsius, weather_condition, speed AS wind_speed_m_s
FROM hourly
LEFT JOIN newest ON newest.station_id = hourly.station_id
LEFT JOIN weather ON weather.join_hour = hourly.join_hour
