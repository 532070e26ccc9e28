SELECT * EXCLUDE (kind) FROM hourly_weather
