SELECT * EXCLUDE (processed_at), observation_time::DATE AS observation_date, count(*) AS copies,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM station_readings
GROUP BY ALL
