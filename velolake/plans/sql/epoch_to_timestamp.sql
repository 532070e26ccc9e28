SELECT dt, make_timestamp(dt * 1000000) AS observation_time FROM bronze_weather
