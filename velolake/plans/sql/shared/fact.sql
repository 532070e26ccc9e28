SELECT station_id, join_hour, observation_time AS exact_observation_time, nb_bikes AS total_bikes,
       nb_standard_bikes, nb_e_bikes, nb_empty_docks,
       if(nb_docks = 0, 0, round(nb_bikes / nb_docks * 100, 2)) AS utilization_pct,
       coalesce(nb_bikes = 0, false) AS is_station_empty,
       coalesce(nb_bikes = nb_docks, false) AS is_station_full
FROM last_of_hour
