SELECT here.station_id, there.station_id AS other_id,
       round(2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(there.latitude - here.latitude) / 2), 2)
           + cos(radians(here.latitude)) * cos(radians(there.latitude))
             * pow(sin(radians(there.longitude - here.longitude) / 2), 2)
       ))))::BIGINT AS distance_m
FROM located AS here, located AS there
