WITH stars(is_new, cutoff) AS (
    VALUES (false, TIMESTAMP '2024-11-04'), (true, TIMESTAMP 'infinity')
), star_rows AS (
    SELECT is_new, 'dim_station' AS table_name, station_id, NULL::TIMESTAMP AS hour,
           json_array(station_name, latitude, longitude, nb_docks)::VARCHAR AS content
    FROM ranked_readings JOIN stars ON processed_at < cutoff
    QUALIFY recency = max(recency) OVER (PARTITION BY is_new, station_id)
    UNION ALL
    SELECT is_new, 'dim_weather', NULL, join_hour,
           json_array(temperature_celsius, weather_condition, wind_speed_m_s)::VARCHAR
    FROM ranked_weather JOIN stars ON processed_at < cutoff
    QUALIFY recency = max(recency) OVER (PARTITION BY is_new, join_hour)
    UNION ALL
    SELECT is_new, 'fact_station_status', station_id, join_hour,
           json_array(
               observation_time, nb_bikes, nb_standard_bikes, nb_e_bikes, nb_empty_docks,
               if(nb_docks = 0, 0, round(nb_bikes / nb_docks * 100, 2)) + 0.0,
               coalesce(nb_bikes = nb_docks, false)
           )::VARCHAR
    FROM ranked_readings JOIN stars ON processed_at < cutoff
    QUALIFY recency = max(recency) OVER (PARTITION BY is_new, station_id, join_hour)
)
SELECT table_name, hour::DATE AS service_date, count(before) AS rows_while_staged,
       count(after) AS rows_after, count(*) FILTER (before IS NULL) AS added_rows,
       count(*) FILTER (before <> after) AS changed_rows
FROM (
    SELECT table_name, station_id, hour, max(content) FILTER (NOT is_new) AS before,
           max(content) FILTER (is_new) AS after
    FROM star_rows
    GROUP BY ALL
)
GROUP BY ALL
