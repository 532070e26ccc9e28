WITH judged AS (
    SELECT *, CASE WHEN observation_time > processed_at THEN 'ahead'
                   WHEN observation_time < processed_at - INTERVAL 30 DAY THEN 'reset' END AS fault,
           floor((epoch_us(observation_time) - epoch_us(processed_at)) / 1e6) AS seconds_off,
           count(*) OVER (PARTITION BY station_id) AS timed_rows,
           max(processed_at) OVER (PARTITION BY station_id) AS latest_load
    FROM station_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
)
SELECT station_id, fault, count(*) AS readings, min(processed_at) AS first_load,
       max(processed_at) AS last_load, max(abs(seconds_off))::BIGINT AS largest_offset_seconds,
       count(*) / max(timed_rows) AS reading_share,
       bool_or(processed_at = latest_load) AS is_ongoing
FROM judged
WHERE fault IS NOT NULL
GROUP BY station_id, fault
