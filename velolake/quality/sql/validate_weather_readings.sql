SELECT * EXCLUDE (middle), concat_ws(',',
    if(observation_time IS NULL, 'no_time', NULL),
    if(temperature_celsius IS NULL OR humidity_percent IS NULL OR wind_speed_m_s IS NULL
       OR weather_condition IS NULL, 'missing_value', NULL),
    if(temperature_celsius NOT BETWEEN -60 AND 60, 'bad_temperature', NULL),
    if(humidity_percent NOT BETWEEN 0 AND 100, 'bad_humidity', NULL),
    if(wind_speed_m_s NOT BETWEEN 0 AND 75, 'bad_wind', NULL),
    if(weather_condition NOT IN (
        'Clear', 'Clouds', 'Mist', 'Fog', 'Haze', 'Drizzle', 'Rain', 'Snow', 'Thunderstorm'
    ), 'odd_condition', NULL),
    if(observation_time IS NOT NULL AND abs(temperature_celsius - middle) > 10,
       'stray_temperature', NULL)
) AS reasons
FROM (
    SELECT *, median(temperature_celsius) OVER (PARTITION BY date_trunc('hour', observation_time))
        AS middle
    FROM weather_readings
)
WHERE reasons <> ''
