SELECT fact.*, temperature_celsius, weather_condition, wind_speed_m_s
FROM fact
LEFT JOIN hourly_weather USING (join_hour)
