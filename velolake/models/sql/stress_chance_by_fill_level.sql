WITH RECURSIVE levels AS (
    SELECT station_id, join_hour,
           CASE state WHEN 'empty' THEN -1 WHEN 'full' THEN 4
                ELSE (4 * nb_bikes::BIGINT // nb_docks)::INTEGER END AS level
    FROM station_hours
    WHERE nb_docks > 0 AND nb_bikes BETWEEN 0 AND nb_docks
), transitions AS MATERIALIZED (
    SELECT earlier.station_id, earlier.level, later.level AS next_level, count(*) AS seen,
           (sum(count(*)) OVER (PARTITION BY earlier.station_id, earlier.level))::BIGINT AS total
    FROM levels AS earlier
    JOIN levels AS later
      ON later.station_id = earlier.station_id
     AND later.join_hour = earlier.join_hour + INTERVAL 1 HOUR
    WHERE earlier.level BETWEEN 0 AND 3
    GROUP BY earlier.station_id, earlier.level, later.level
), walk AS (
    SELECT DISTINCT station_id, level AS fill_level, total AS moves, 0 AS step, level,
           1::DOUBLE AS chance
    FROM transitions
    UNION ALL
    SELECT station_id, fill_level, moves, step + 1, coalesce(next_level, level),
           sum(chance * coalesce(seen / total, 1))
    FROM walk
    LEFT JOIN transitions USING (station_id, level)
    WHERE step < 12
    GROUP BY ALL
)
SELECT station_id, fill_level, moves, sum(if(level = -1, chance, 0)) AS empty_chance,
       sum(if(level = 4, chance, 0)) AS full_chance
FROM walk
WHERE step = 12
GROUP BY ALL
