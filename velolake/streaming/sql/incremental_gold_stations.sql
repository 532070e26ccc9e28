SELECT fact.*, station_name, nb_docks AS total_docks
FROM fact
LEFT JOIN last_of_station USING (station_id)
