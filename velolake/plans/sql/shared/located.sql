SELECT station_id, latitude, longitude, nb_bikes AS last_bikes, nb_docks AS total_docks,
       floor(round(latitude * 1e6) / 1e4)::BIGINT AS lat_cell,
       floor(round(longitude * 1e6) / 1e4)::BIGINT AS lon_cell
FROM last_of_station
WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0)
