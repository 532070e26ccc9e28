WITH onsets AS (
    SELECT join_hour AS onset
    FROM hourly_weather AS turn
    WHERE kind = 'adverse' AND 3 = (
        SELECT count(*)
        FROM hourly_weather AS earlier
        WHERE earlier.kind = 'fair' AND earlier.join_hour < turn.join_hour
          AND earlier.join_hour >= turn.join_hour - INTERVAL 3 HOUR
    )
), flows AS (
    SELECT *, avg(departures) OVER (PARTITION BY station_id, hour_of_day) AS usual
    FROM changes
    WHERE net_change IS NOT NULL
)
SELECT date_diff('hour', onset, join_hour)::INTEGER AS offset_hours,
       count(DISTINCT onset) AS onsets, count(*) AS flow_hours,
       sum(departures)::BIGINT AS departures, sum(usual) AS usual_departures
FROM onsets
JOIN flows ON join_hour BETWEEN onset - INTERVAL 3 HOUR AND onset + INTERVAL 6 HOUR
GROUP BY ALL
