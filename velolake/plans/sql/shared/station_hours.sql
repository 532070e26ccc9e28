SELECT station_id, join_hour, observation_time, nb_bikes, nb_standard_bikes, nb_e_bikes,
       nb_empty_docks, nb_docks, hour(join_hour)::INTEGER AS hour_of_day,
       if(isodow(join_hour) >= 6, 'weekend', 'weekday') AS day_type,
       CASE WHEN nb_bikes = 0 THEN 'empty' WHEN nb_bikes = nb_docks THEN 'full' END AS state,
       if(nb_docks = 0, 0, round(nb_bikes / nb_docks * 100, 2)) AS utilization_pct
FROM last_of_hour
WHERE station_id IS NOT NULL AND join_hour IS NOT NULL
  AND nb_bikes IS NOT NULL AND nb_docks IS NOT NULL AND NOT (nb_bikes = 0 AND nb_docks = 0)
