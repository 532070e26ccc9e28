SELECT *, date_trunc('hour', observation_time) AS join_hour,
       row_number() OVER (
           ORDER BY observation_time NULLS FIRST, station_name NULLS FIRST, latitude NULLS FIRST,
                    longitude NULLS FIRST, nb_bikes NULLS FIRST, nb_standard_bikes NULLS FIRST,
                    nb_e_bikes NULLS FIRST, nb_empty_docks NULLS FIRST, nb_docks NULLS FIRST
       ) AS recency
FROM station_readings
