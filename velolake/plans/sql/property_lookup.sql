SELECT station_id AS id, count_text, stamp_text FROM flat_stations WHERE origin = 'bronze'
