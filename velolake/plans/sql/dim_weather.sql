SELECT join_hour, temperature_celsius, weather_condition, wind_speed_m_s FROM hourly_weather
