WITH RECURSIVE walks AS MATERIALIZED (
    SELECT station_id, other_id FROM distances WHERE distance_m <= 300
), reached AS (
    SELECT * FROM walks
    UNION
    SELECT reached.station_id, walks.other_id
    FROM reached
    JOIN walks ON walks.station_id = reached.other_id
)
SELECT reached.station_id, min(other_id) AS group_id, count(*) AS group_stations,
       coalesce(sum(total_docks), 0)::BIGINT AS group_docks
FROM reached
JOIN located ON located.station_id = other_id
GROUP BY ALL
