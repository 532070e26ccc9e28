SELECT fact.*, station_name, latitude, longitude, nb_docks AS total_docks
FROM fact
LEFT JOIN last_of_station USING (station_id)
