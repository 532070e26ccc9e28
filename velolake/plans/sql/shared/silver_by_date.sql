SELECT table_name, observation_time::DATE AS observation_date, count(*) AS row_count,
       count(DISTINCT subject) AS subjects, min(observation_time) AS first_observed,
       max(observation_time) AS last_observed
FROM (
    SELECT 'silver_bike' AS table_name, station_id AS subject, observation_time FROM flat_backlog
    UNION ALL
    SELECT 'silver_weather', city, observation_time FROM flat_weather
)
GROUP BY ALL
