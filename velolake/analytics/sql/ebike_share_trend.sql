SELECT service_date, electric AS e_bikes_docked, standard AS standard_bikes_docked,
       electric / nullif(electric + standard, 0) AS e_bike_share,
       sum(electric) OVER week / nullif(sum(electric + standard) OVER week, 0) AS e_bike_share_7d,
       standard_only_hours
FROM (
    SELECT join_hour::DATE AS service_date, sum(nb_e_bikes)::BIGINT AS electric,
           sum(nb_standard_bikes)::BIGINT AS standard,
           count(*) FILTER (nb_e_bikes = 0 AND nb_standard_bikes > 0) AS standard_only_hours
    FROM station_hours
    WHERE nb_e_bikes IS NOT NULL AND nb_standard_bikes IS NOT NULL
    GROUP BY ALL
)
WINDOW week AS (ORDER BY service_date RANGE INTERVAL 6 DAY PRECEDING)
