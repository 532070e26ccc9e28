SELECT * FROM station_readings
