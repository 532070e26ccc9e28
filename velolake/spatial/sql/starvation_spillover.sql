WITH exposures AS (
    SELECT DISTINCT distances.station_id, join_hour + INTERVAL 1 HOUR AS join_hour, true AS exposed
    FROM distances
    JOIN station_hours AS neighbour ON neighbour.station_id = other_id
    WHERE distance_m <= 300 AND other_id <> distances.station_id AND state = 'empty'
), compared AS (
    SELECT station_id, exposed, departures,
           avg(departures) FILTER (exposed IS NULL)
               OVER (PARTITION BY station_id, hour_of_day, day_type) AS usual
    FROM changes
    LEFT JOIN exposures USING (station_id, join_hour)
    WHERE previous_bikes > 0
)
SELECT station_id, count(*) AS exposed_hours, sum(departures)::BIGINT AS departures,
       sum(usual) AS usual_departures, sum(departures) / nullif(sum(usual), 0) AS spillover_ratio
FROM compared
WHERE exposed AND usual IS NOT NULL
GROUP BY station_id
