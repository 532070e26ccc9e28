SELECT dt, name, temp, humidity, speed, conditions FROM landed_weather
