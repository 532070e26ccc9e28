SELECT make_timestamp(dt * 1000000) AS observation_time, name AS city, temp AS temperature_celsius,
       humidity AS humidity_percent, speed AS wind_speed_m_s, weather_condition,
       TIMESTAMP '2024-12-01' AS processed_at
FROM landed_weather
