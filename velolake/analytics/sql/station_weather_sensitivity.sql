WITH fair AS (
    SELECT station_id, hour_of_day, day_type, avg(departures) AS usual
    FROM changes_in_weather
    WHERE net_change IS NOT NULL AND weather_class = 'fair'
    GROUP BY ALL
)
SELECT station_id, count(*) AS matched_hours, sum(departures)::BIGINT AS actual_departures,
       sum(usual) AS expected_departures,
       actual_departures / nullif(expected_departures, 0) AS demand_ratio
FROM changes_in_weather
JOIN fair USING (station_id, hour_of_day, day_type)
WHERE net_change IS NOT NULL AND weather_class = 'adverse'
GROUP BY station_id
