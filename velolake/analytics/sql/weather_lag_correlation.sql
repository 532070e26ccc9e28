WITH demand AS (
    SELECT join_hour,
           avg(departures) - avg(avg(departures)) OVER (PARTITION BY hour(join_hour)) AS excess
    FROM changes
    WHERE net_change IS NOT NULL
    GROUP BY join_hour
), measured AS (
    SELECT 'temperature' AS measure, join_hour, temperature_celsius AS value
    FROM hourly_weather
    WHERE temperature_celsius BETWEEN -60 AND 60
    UNION ALL
    SELECT 'wind', join_hour, wind_speed_m_s
    FROM hourly_weather
    WHERE wind_speed_m_s BETWEEN 0 AND 75
), paired AS (
    SELECT measure, date_diff('hour', measured.join_hour, demand.join_hour) AS lag, excess, value
    FROM demand, measured
)
SELECT measure, lag::INTEGER AS lag_hours, count(value) AS pairs,
       CASE WHEN pairs >= 3 AND min(value) < max(value) AND max(excess) - min(excess) > 1e-12
            THEN corr(excess, value) END AS correlation
FROM (SELECT unnest(['temperature', 'wind']) AS measure)
CROSS JOIN range(7) AS lags(lag)
LEFT JOIN paired USING (measure, lag)
GROUP BY measure, lag
