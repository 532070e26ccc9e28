SELECT * EXCLUDE (processed_at, recency)
FROM ranked_readings
QUALIFY recency = max(recency) OVER (PARTITION BY station_id, join_hour)
