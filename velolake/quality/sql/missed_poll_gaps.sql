WITH polled AS (
    SELECT feed, district_id, date_trunc('hour', run_ts) AS hour, bool_or(accepted) AS covered,
           count(*) AS tries
    FROM attempts
    GROUP BY ALL
), missing AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY feed, district_id ORDER BY hour))
        AS stretch
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM polled)
    CROSS JOIN (SELECT DISTINCT district_id FROM polled)
    CROSS JOIN (SELECT unnest(['bike', 'weather']) AS feed)
    LEFT JOIN polled USING (feed, district_id, hour)
    WHERE covered IS NOT true
)
SELECT feed, district_id, min(hour) AS gap_start, count(*) AS missing_hours,
       coalesce(sum(tries), 0)::BIGINT AS failed_attempts
FROM missing
GROUP BY feed, district_id, stretch
