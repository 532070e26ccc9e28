WITH states AS (
    SELECT station_id, observation_time AS alert_time,
           CASE nb_bikes WHEN 0 THEN 'empty' WHEN nb_docks THEN 'full' ELSE 'normal' END AS state
    FROM observations
), steps AS (
    SELECT *, lag(state, 1, 'normal') OVER (PARTITION BY station_id ORDER BY alert_time)
        AS previous_state
    FROM states
)
SELECT *, lag(alert_time) OVER (PARTITION BY station_id ORDER BY alert_time) AS previous_alert_time
FROM steps
WHERE state <> previous_state
