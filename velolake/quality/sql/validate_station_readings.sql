SELECT *, concat_ws(',',
    if(station_id IS NULL OR station_id = '', 'no_station', NULL),
    if(observation_time IS NULL, 'no_time', NULL),
    if(observation_time > processed_at, 'future_time', NULL),
    if(observation_time < processed_at - INTERVAL 30 DAY, 'ancient_time', NULL),
    if(latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
       OR (latitude = 0 AND longitude = 0), 'bad_position', NULL),
    if(list_count([nb_bikes, nb_standard_bikes, nb_e_bikes, nb_empty_docks, nb_docks]) < 5,
       'missing_count', NULL),
    if(nb_bikes < 0 OR nb_standard_bikes < 0 OR nb_e_bikes < 0 OR nb_empty_docks < 0
       OR nb_docks < 0, 'negative_count', NULL),
    if(nb_bikes::BIGINT + nb_empty_docks > nb_docks, 'over_capacity', NULL),
    if(nb_standard_bikes::BIGINT + nb_e_bikes <> nb_bikes, 'type_mismatch', NULL)
) AS reasons
FROM station_readings
WHERE reasons <> ''
