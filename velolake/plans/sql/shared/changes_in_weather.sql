SELECT changes.*, temperature_celsius, wind_speed_m_s, weather_condition,
       coalesce(kind, 'unknown') AS weather_class
FROM changes
LEFT JOIN hourly_weather USING (join_hour)
