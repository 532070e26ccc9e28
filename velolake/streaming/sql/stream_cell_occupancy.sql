SELECT date_trunc('hour', observation_time) - to_hours(back) AS window_start,
       floor(round(latitude * 1e6) / 1e4)::BIGINT AS lat_cell,
       floor(round(longitude * 1e6) / 1e4)::BIGINT AS lon_cell, count(*) AS observations,
       count(*) FILTER (nb_bikes = 0) AS empty_observations,
       sum(nb_bikes) / sum(nb_docks) AS occupancy
FROM (
    SELECT DISTINCT station_id, observation_time, latitude, longitude, nb_bikes, nb_docks
    FROM station_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND nb_bikes IS NOT NULL AND nb_docks > 0
), range(3) AS slides(back)
GROUP BY ALL
