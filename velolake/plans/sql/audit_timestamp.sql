SELECT station_id, processed_at, TIMESTAMP '2024-12-01' AS gold_loaded_at FROM station_readings
