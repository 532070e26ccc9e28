SELECT make_timestamp(dt * 1000000) AS observation_time, name AS city,
       record.main.temp AS temperature_celsius, record.main.humidity AS humidity_percent,
       record.wind.speed AS wind_speed_m_s, weather[1].main AS weather_condition,
       TIMESTAMP '2024-12-01' AS processed_at
FROM bronze_weather AS record
