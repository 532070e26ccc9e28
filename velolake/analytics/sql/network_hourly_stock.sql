WITH counted AS (
    SELECT join_hour + to_hours(age) AS at_hour, age, nb_bikes, nb_docks
    FROM station_hours, range(7) AS ages(age)
    WHERE at_hour <= (SELECT max(join_hour) FROM station_hours)
    QUALIFY age = min(age) OVER (PARTITION BY station_id, at_hour)
)
SELECT at_hour AS join_hour, count(*) FILTER (age = 0) AS reporting_stations,
       count(*) FILTER (age > 0) AS carried_stations, sum(nb_bikes)::BIGINT AS docked_bikes,
       sum(nb_docks)::BIGINT AS docks,
       max(docked_bikes) OVER (PARTITION BY at_hour::DATE) - docked_bikes AS bikes_in_use
FROM counted
GROUP BY at_hour
