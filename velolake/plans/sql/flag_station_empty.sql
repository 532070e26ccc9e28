SELECT station_id, observation_time, nb_bikes, nb_docks,
       coalesce(nb_bikes = 0, false) AS is_station_empty
FROM station_readings
