WITH stamps AS (
    SELECT DISTINCT station_id, observation_time AS seen
    FROM station_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
), marked AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY station_id ORDER BY seen) + INTERVAL 3 HOUR
        AS resumes
    FROM stamps
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY station_id ORDER BY seen) AS number
    FROM marked
)
SELECT station_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS observations,
       lead(min(seen)) OVER (PARTITION BY station_id ORDER BY number) AS next_seen
FROM numbered
GROUP BY station_id, number
