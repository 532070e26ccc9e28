SELECT CASE WHEN temperature_celsius BETWEEN -60 AND 60
            THEN (floor(temperature_celsius / 5) * 5)::INTEGER END AS temperature_band,
       CASE WHEN wind_speed_m_s BETWEEN 0 AND 75
            THEN (floor(wind_speed_m_s / 2) * 2)::INTEGER END AS wind_band,
       count(DISTINCT join_hour) AS clock_hours, count(*) AS flow_hours,
       sum(departures)::BIGINT AS departures, avg(departures) AS departures_per_flow_hour
FROM changes_in_weather
WHERE net_change IS NOT NULL
GROUP BY ALL
