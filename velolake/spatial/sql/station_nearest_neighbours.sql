SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id)::INTEGER AS place,
       other_id AS neighbour_id, distance_m
FROM distances
WHERE other_id <> station_id
QUALIFY place <= 5
