WITH rates AS (
    SELECT station_id, avg((nb_bikes = 0)::INTEGER) AS rate
    FROM station_hours
    JOIN located USING (station_id)
    GROUP BY ALL
), network AS (
    SELECT count(*) AS stations, avg(rate) AS mean, stddev_pop(rate) AS deviation,
           min(rate) < max(rate) AS varies
    FROM rates
)
SELECT own.station_id, own.rate AS empty_rate, count(*) AS neighbourhood,
       CASE WHEN varies AND neighbourhood < stations
            THEN (sum(other.rate) - neighbourhood * mean) / deviation
                 / sqrt(neighbourhood * (stations - neighbourhood) / (stations - 1))
       END AS z_score
FROM rates AS own
JOIN distances ON distances.station_id = own.station_id AND distance_m <= 500
JOIN rates AS other ON other.station_id = other_id, network
GROUP BY own.station_id, own.rate, stations, mean, deviation, varies
