SELECT station_id, join_hour, count(*) AS readings, count(DISTINCT observation_time) AS stamps,
       min(nb_bikes) AS min_bikes, max(nb_bikes) AS max_bikes,
       last(nb_bikes ORDER BY recency) AS kept_bikes,
       bool_or(stressed) AND NOT last(stressed ORDER BY recency) AS hides_stress
FROM (SELECT *, coalesce(nb_bikes IN (0, nb_docks), false) AS stressed FROM ranked_readings)
WHERE station_id IS NOT NULL AND join_hour IS NOT NULL
GROUP BY station_id, join_hour
HAVING count(DISTINCT nb_bikes) >= 2
