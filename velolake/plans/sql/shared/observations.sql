SELECT *
FROM ranked_readings
WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
  AND nb_bikes IS NOT NULL AND nb_docks > 0
QUALIFY recency = max(recency) OVER (PARTITION BY station_id, observation_time)
