SELECT *, abs(net_change) AS turnover, if(net_change > 0, 0, -net_change) AS departures,
       if(net_change < 0, 0, net_change) AS arrivals,
       if(e_bike_change > 0, 0, -e_bike_change) AS e_bike_departures,
       if(standard_change > 0, 0, -standard_change) AS standard_departures
FROM (
    SELECT later.*, earlier.nb_bikes AS previous_bikes, earlier.state AS previous_state,
           earlier.nb_e_bikes::BIGINT AS previous_e_bikes,
           earlier.nb_standard_bikes AS previous_standard_bikes,
           later.nb_bikes::BIGINT - earlier.nb_bikes AS net_change,
           later.nb_e_bikes::BIGINT - earlier.nb_e_bikes AS e_bike_change,
           later.nb_standard_bikes::BIGINT - earlier.nb_standard_bikes AS standard_change
    FROM station_hours AS later
    LEFT JOIN station_hours AS earlier
      ON earlier.station_id = later.station_id
     AND earlier.join_hour = later.join_hour - INTERVAL 1 HOUR
)
