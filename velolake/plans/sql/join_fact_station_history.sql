SELECT fact.*, version, station_name, latitude, longitude, total_docks
FROM fact
LEFT JOIN station_versions
  ON station_versions.station_id = fact.station_id
 AND exact_observation_time >= valid_from
 AND (is_current OR exact_observation_time < valid_to)
