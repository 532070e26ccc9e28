SELECT station_id, depot_id,
       CASE WHEN depot_id IS NOT NULL THEN round(2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(depots.latitude - located.latitude) / 2), 2)
           + cos(radians(located.latitude)) * cos(radians(depots.latitude))
             * pow(sin(radians(depots.longitude - located.longitude) / 2), 2)
       ))))::BIGINT END AS distance_m
FROM located
LEFT JOIN depots
  ON depots.latitude BETWEEN -90 AND 90 AND depots.longitude BETWEEN -180 AND 180
 AND NOT (depots.latitude = 0 AND depots.longitude = 0)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, depot_id) = 1
