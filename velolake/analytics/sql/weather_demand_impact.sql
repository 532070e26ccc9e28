SELECT weather_condition, weather_class, count(*) AS station_hours,
       avg(utilization_pct) AS avg_utilization_pct, count(net_change) AS flow_hours,
       coalesce(sum(departures), 0)::BIGINT AS departures,
       avg(departures) AS departures_per_flow_hour
FROM changes_in_weather
GROUP BY ALL
