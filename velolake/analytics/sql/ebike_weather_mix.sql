SELECT *, e_bikes_docked / nullif(e_bikes_docked + standard_bikes_docked, 0) AS e_bike_stock_share,
       e_bike_departures / nullif(e_bike_departures + standard_departures, 0)
           AS e_bike_departure_share
FROM (
    SELECT weather_class,
           coalesce(sum(nb_e_bikes) FILTER (nb_standard_bikes IS NOT NULL), 0)::BIGINT
               AS e_bikes_docked,
           coalesce(sum(nb_standard_bikes) FILTER (nb_e_bikes IS NOT NULL), 0)::BIGINT
               AS standard_bikes_docked,
           coalesce(sum(e_bike_departures) FILTER (standard_change IS NOT NULL), 0)::BIGINT
               AS e_bike_departures,
           coalesce(sum(standard_departures) FILTER (e_bike_change IS NOT NULL), 0)::BIGINT
               AS standard_departures
    FROM changes_in_weather
    GROUP BY ALL
)
