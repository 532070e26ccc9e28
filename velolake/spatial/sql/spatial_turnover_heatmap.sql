SELECT floor(round(latitude * 1e6) / 1e4)::BIGINT AS lat_cell,
       floor(round(longitude * 1e6) / 1e4)::BIGINT AS lon_cell, hour_of_day,
       count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       avg(utilization_pct) AS avg_utilization_pct,
       coalesce(sum(net_change), 0)::BIGINT AS net_change,
       coalesce(sum(turnover), 0)::BIGINT AS turnover,
       sum(turnover) / nullif(sum(last_of_station.nb_docks) FILTER (previous_bikes IS NOT NULL), 0)
           AS turnover_rate
FROM changes
JOIN last_of_station USING (station_id)
GROUP BY ALL
