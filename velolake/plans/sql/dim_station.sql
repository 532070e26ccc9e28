SELECT station_id, station_name, latitude, longitude, nb_docks AS total_docks FROM last_of_station
