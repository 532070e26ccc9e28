SELECT * EXCLUDE (hour_of_day, day_type) FROM station_hours
