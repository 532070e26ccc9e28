SELECT district_id, run_ts, count(*) FILTER (feed = 'bike') AS bike_attempts,
       count(*) FILTER (feed = 'weather') AS weather_attempts,
       bool_or(accepted AND feed = 'bike') AS bike_landed,
       bool_or(accepted AND feed = 'weather') AS weather_landed,
       bike_landed AND weather_landed AS triggers_silver,
       CASE WHEN triggers_silver THEN greatest(
           min(fetched_at) FILTER (accepted AND feed = 'bike'),
           min(fetched_at) FILTER (accepted AND feed = 'weather')
       ) END AS ready_at
FROM attempts
GROUP BY district_id, run_ts
