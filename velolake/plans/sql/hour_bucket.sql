SELECT station_id, observation_time, date_trunc('hour', observation_time) AS join_hour
FROM station_readings
