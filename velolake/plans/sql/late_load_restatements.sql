WITH loads AS (
    SELECT station_id, date_trunc('hour', observation_time) AS join_hour, processed_at,
           count(*) AS loaded, max(observation_time) AS newest
    FROM station_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(earlier.newest)
        FROM loads AS earlier
        WHERE earlier.station_id = loads.station_id AND earlier.join_hour = loads.join_hour
          AND earlier.processed_at < loads.processed_at
    ) AS known
    FROM loads
)
SELECT processed_at, join_hour::DATE AS observation_date, sum(loaded)::BIGINT AS rows_loaded,
       count(*) FILTER (known IS NULL) AS new_hours,
       count(*) FILTER (newest > known) AS restated_hours,
       count(*) FILTER (newest <= known) AS unchanged_hours,
       (processed_at::DATE - observation_date)::INTEGER AS days_back
FROM compared
GROUP BY processed_at, observation_date
