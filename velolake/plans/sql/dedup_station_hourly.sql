SELECT * FROM last_of_hour
