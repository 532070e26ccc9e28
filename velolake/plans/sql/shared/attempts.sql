SELECT *,
       accepted AND row_number() OVER (
           PARTITION BY feed, district_id, run_ts, accepted ORDER BY fetched_at DESC, poll_id DESC
       ) = 1 AS landed,
       CASE WHEN accepted THEN payload ELSE 'null' END::JSON AS body
FROM (
    SELECT *, coalesce(status < 400 AND json_valid(payload), false) AS accepted
    FROM (
        SELECT 'bike' AS feed, * FROM bike_polls
        UNION ALL
        SELECT 'weather', * FROM weather_polls
    )
)
