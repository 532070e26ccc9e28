WITH days AS (
    SELECT station_id, day_type, first(nb_bikes ORDER BY join_hour)::BIGINT AS opening,
           opening - min(nb_bikes) AS drawdown, max(nb_bikes) - opening AS buildup,
           max(nb_docks) AS docks
    FROM station_hours
    GROUP BY station_id, day_type, join_hour::DATE
    HAVING count(*) >= 18
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY station_id, day_type ORDER BY drawdown) AS stocked,
           cume_dist() OVER (PARTITION BY station_id, day_type ORDER BY buildup) AS roomy
    FROM days
)
SELECT station_id, day_type, count(*) AS dates,
       min(drawdown) FILTER (stocked >= 0.9) AS bikes_needed,
       min(buildup) FILTER (roomy >= 0.9) AS docks_needed, max(docks) AS capacity,
       bikes_needed + docks_needed > capacity AS needs_daytime_visit
FROM ranked
GROUP BY station_id, day_type
