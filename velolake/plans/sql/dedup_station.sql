SELECT * FROM last_of_station
