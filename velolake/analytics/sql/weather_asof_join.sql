WITH reports AS (
    SELECT *
    FROM ranked_weather
    WHERE observation_time IS NOT NULL AND weather_condition IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY observation_time)
), stamps AS (
    SELECT DISTINCT station_id, observation_time AS seen
    FROM station_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
), matched AS (
    SELECT stamps.*, recency FROM stamps ASOF LEFT JOIN reports ON seen >= observation_time
)
SELECT station_id, seen AS observation_time, reports.observation_time AS weather_time,
       temperature_celsius, wind_speed_m_s, weather_condition,
       (epoch_us(seen) - epoch_us(weather_time)) // 1000000 AS age_seconds
FROM matched
LEFT JOIN reports
  ON reports.recency = matched.recency AND reports.observation_time >= seen - INTERVAL 3 HOUR
