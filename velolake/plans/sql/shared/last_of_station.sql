SELECT * EXCLUDE (processed_at, join_hour, recency)
FROM ranked_readings
QUALIFY recency = max(recency) OVER (PARTITION BY station_id)
