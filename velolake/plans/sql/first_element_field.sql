SELECT dt, weather[1].main AS weather_condition FROM bronze_weather
