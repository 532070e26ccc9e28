SELECT *, e_bike_departures / nullif(expected_e_bike_departures, 0) AS preference
FROM (
    SELECT station_id, count(*) AS choice_hours,
           sum(e_bike_departures)::BIGINT AS e_bike_departures,
           sum(standard_departures)::BIGINT AS standard_departures,
           sum((e_bike_departures + standard_departures)
               * (previous_e_bikes / (previous_e_bikes + previous_standard_bikes)))
               AS expected_e_bike_departures
    FROM changes
    WHERE nb_e_bikes IS NOT NULL AND nb_standard_bikes IS NOT NULL
      AND previous_e_bikes > 0 AND previous_standard_bikes > 0
    GROUP BY ALL
)
