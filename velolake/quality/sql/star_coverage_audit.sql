SELECT station_id, count(join_hour) AS observed_hours, min(join_hour) AS first_hour,
       max(join_hour) AS last_hour,
       coalesce(date_diff('hour', first_hour, last_hour) + 1 - observed_hours, 0) AS missing_hours,
       coalesce(max(date_diff('hour', previous_hour, join_hour)) - 1, 0) AS longest_gap_hours,
       count(join_hour) - count(observation_time) AS hours_without_weather,
       bool_or(join_hour IS NULL) AS has_null_hour
FROM (
    SELECT station_id, join_hour,
           lag(join_hour) OVER (PARTITION BY station_id ORDER BY join_hour) AS previous_hour
    FROM last_of_hour
)
LEFT JOIN hourly_weather USING (join_hour)
GROUP BY station_id
