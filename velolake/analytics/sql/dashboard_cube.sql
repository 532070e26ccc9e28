SELECT weather_class, day_type, hour_of_day, count(DISTINCT station_id) AS stations,
       count(*) AS station_hours, count(*) FILTER (state = 'empty') AS empty_hours,
       count(*) FILTER (state = 'full') AS full_hours,
       sum(nb_bikes) / nullif(sum(nb_docks), 0) AS occupancy
FROM changes_in_weather
GROUP BY CUBE (weather_class, day_type, hour_of_day)
HAVING count(*) > 0
