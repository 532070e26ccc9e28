SELECT station_id, observation_time, nb_bikes, nb_docks,
       if(nb_docks = 0, 0, round(nb_bikes / nb_docks * 100, 2)) AS utilization_pct
FROM station_readings
