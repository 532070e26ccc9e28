WITH slots AS (
    SELECT station_id, hour_of_day, day_type, avg(departures) AS demand
    FROM changes
    WHERE previous_bikes >= 3
    GROUP BY ALL
)
SELECT station_id, count(*) AS starved_hours, count(demand) AS estimated_hours,
       coalesce(sum(demand), 0) AS lost_hires
FROM changes
LEFT JOIN slots USING (station_id, hour_of_day, day_type)
WHERE previous_bikes = 0
GROUP BY station_id
