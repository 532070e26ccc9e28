SELECT 'dim_station' AS table_name, count(*) AS row_count,
       count(*) FILTER (station_id IS NULL) AS null_key_rows, NULL::TIMESTAMP AS first_hour,
       NULL::TIMESTAMP AS last_hour, coalesce(sum(nb_docks), 0)::BIGINT AS control_total
FROM last_of_station
UNION ALL
SELECT 'dim_weather', count(*), count(*) FILTER (join_hour IS NULL), min(join_hour),
       max(join_hour), count(weather_condition)
FROM hourly_weather
UNION ALL
SELECT 'fact_station_status', count(*), count(*) FILTER (station_id IS NULL OR join_hour IS NULL),
       min(join_hour), max(join_hour), coalesce(sum(nb_bikes), 0)::BIGINT
FROM last_of_hour
