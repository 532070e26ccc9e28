SELECT station_id, min(join_hour) AS first_hour, max(join_hour) AS last_hour,
       count(*) AS observed_hours, nb_bikes AS total_bikes
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY join_hour)
        - row_number() OVER (PARTITION BY station_id, nb_bikes, nb_docks ORDER BY join_hour) AS run
    FROM station_hours
)
WHERE nb_bikes > 0 AND nb_bikes < nb_docks
GROUP BY station_id, nb_bikes, nb_docks, run
HAVING observed_hours >= 12 AND last_hour >= first_hour + INTERVAL 24 HOUR
