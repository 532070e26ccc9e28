SELECT station_id, join_hour, nb_bikes AS total_bikes, net_change, departures, arrivals, turnover,
       e_bike_departures, standard_departures
FROM changes
