SELECT state, hour_of_day,
       row_number() OVER (
           PARTITION BY state, hour_of_day ORDER BY state_rate DESC, observed_hours DESC, station_id
       )::INTEGER AS place,
       station_id, observed_hours, state_hours, state_rate
FROM (
    SELECT judged AS state, hour_of_day, station_id, count(*) AS observed_hours,
           count(*) FILTER (station_hours.state = judged) AS state_hours,
           state_hours / observed_hours AS state_rate
    FROM station_hours, (SELECT unnest(['empty', 'full']) AS judged)
    GROUP BY judged, hour_of_day, station_id
)
WHERE observed_hours >= 5 AND state_hours >= 1
QUALIFY place <= 10
