SELECT station_id AS id, count_text, nb_bikes FROM flat_stations WHERE origin = 'bronze'
