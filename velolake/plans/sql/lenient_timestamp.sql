SELECT station_id AS id, stamp_text, observation_time FROM flat_stations WHERE origin = 'bronze'
