SELECT * FROM station_versions
