WITH repaired AS (
    SELECT date_trunc('hour', observation_time) AS join_hour, wind_speed_m_s AS wind,
           temperature_celsius - if(temperature_celsius >= 200, 273.15, 0) AS temperature,
           upper(trim(weather_condition)[1]) || lower(trim(weather_condition)[2:]) AS sky
    FROM weather_readings
    WHERE join_hour IS NOT NULL AND temperature BETWEEN -60 AND 60 AND wind BETWEEN 0 AND 75
      AND sky IN ('Clear', 'Clouds', 'Mist', 'Fog', 'Haze',
                  'Drizzle', 'Rain', 'Snow', 'Thunderstorm')
), measured AS (
    SELECT join_hour, median(temperature) AS temperature, median(wind) AS wind,
           first(sky ORDER BY votes DESC, sky DESC) AS sky, count(*) AS readings
    FROM (SELECT *, count(*) OVER (PARTITION BY join_hour, sky) AS votes FROM repaired)
    GROUP BY join_hour
), stretches AS (
    SELECT *, date_diff('hour', join_hour, lead(join_hour) OVER onward) AS span,
           lead(temperature) OVER onward - temperature AS warming,
           lead(wind) OVER onward - wind AS freshening
    FROM measured
    WINDOW onward AS (ORDER BY join_hour)
)
SELECT join_hour, temperature AS temperature_celsius, sky AS weather_condition,
       wind AS wind_speed_m_s, readings
FROM measured
UNION ALL
SELECT join_hour + to_hours(step), temperature + warming * step / span, sky,
       wind + freshening * step / span, 0
FROM stretches, range(1, 7) AS steps (step)
WHERE step < span AND span <= 7
