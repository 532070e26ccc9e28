SELECT DISTINCT station_id, reading.observation_time, if(nb_bikes = 0, 'empty', 'full') AS state,
       hourly_weather.observation_time AS weather_time, weather_condition, temperature_celsius
FROM station_readings AS reading
LEFT JOIN hourly_weather ON join_hour = date_trunc('hour', reading.observation_time)
WHERE station_id IS NOT NULL AND reading.observation_time IS NOT NULL
  AND nb_docks > 0 AND nb_bikes IN (0, nb_docks)
