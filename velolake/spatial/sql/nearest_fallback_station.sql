WITH options AS (
    SELECT own.station_id, own.join_hour, other_id, distance_m
    FROM station_hours AS own
    JOIN distances ON distances.station_id = own.station_id
    JOIN station_hours AS other ON other.station_id = other_id AND other.join_hour = own.join_hour
    WHERE own.state IS NOT NULL AND other_id <> distances.station_id AND distance_m <= 1000
      AND if(own.state = 'empty', other.nb_bikes, other.nb_empty_docks) > 0
)
SELECT station_id, join_hour, state, count(other_id) AS alternatives,
       first(other_id ORDER BY distance_m, other_id) AS fallback_id, min(distance_m) AS distance_m
FROM station_hours
SEMI JOIN located USING (station_id)
LEFT JOIN options USING (station_id, join_hour)
WHERE state IS NOT NULL
GROUP BY ALL
