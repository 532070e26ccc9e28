SELECT processed_at::DATE AS load_date, station_id,
       (sum(count(*)) OVER (PARTITION BY processed_at::DATE))::BIGINT AS day_rows,
       count(*) AS estimated_rows
FROM station_readings
WHERE station_id IS NOT NULL
GROUP BY processed_at::DATE, station_id
QUALIFY estimated_rows * 50 >= day_rows
