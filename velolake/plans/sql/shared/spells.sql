SELECT runs.*, following.station_id IS NOT NULL AS recovered
FROM (
    SELECT station_id, min(join_hour) AS first_hour, max(join_hour) AS last_hour, state,
           count(*) AS duration_hours
    FROM (
        SELECT *, count(*) FILTER (state IS DISTINCT FROM previous_state)
            OVER (PARTITION BY station_id ORDER BY join_hour) AS number
        FROM changes
    )
    WHERE state IS NOT NULL
    GROUP BY station_id, state, number
) AS runs
LEFT JOIN station_hours AS following
  ON following.station_id = runs.station_id AND following.join_hour = last_hour + INTERVAL 1 HOUR
