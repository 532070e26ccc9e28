SELECT station_id, observation_time, nb_bikes, nb_e_bikes, nb_empty_docks, nb_docks,
       CASE WHEN nb_docks = 0 THEN 'closed' WHEN nb_bikes = 0 THEN 'empty'
            WHEN nb_bikes = nb_docks THEN 'full' WHEN nb_empty_docks = 0 THEN 'blocked'
            ELSE 'open' END AS state
FROM ranked_readings
WHERE station_id IS NOT NULL AND nb_bikes IS NOT NULL AND nb_docks IS NOT NULL
  AND observation_time <= processed_at
QUALIFY recency = max(recency) OVER (PARTITION BY station_id)
