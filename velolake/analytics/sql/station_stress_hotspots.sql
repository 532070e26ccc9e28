SELECT station_id, station_name, latitude, longitude, count(*) AS observed_hours,
       count(*) FILTER (state = 'empty') AS empty_hours,
       count(*) FILTER (state = 'full') AS full_hours, count(state) / count(*) AS stress_rate,
       CASE sign(empty_hours - full_hours) WHEN 1 THEN 'deliver' WHEN -1 THEN 'collect'
            ELSE 'watch' END AS action
FROM station_hours
JOIN last_of_station USING (station_id)
GROUP BY station_id, station_name, latitude, longitude
ORDER BY stress_rate DESC, station_id
LIMIT 20
