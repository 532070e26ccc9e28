SELECT station_id, observation_time, nb_bikes, nb_docks,
       coalesce(nb_bikes = nb_docks, false) AS is_station_full
FROM station_readings
