SELECT station_id,
       avg(net_change) FILTER (isodow(local_hour) < 6 AND hour(local_hour) BETWEEN 7 AND 9)
           AS morning_change,
       avg(net_change) FILTER (isodow(local_hour) < 6 AND hour(local_hour) BETWEEN 16 AND 19)
           AS evening_change,
       CASE WHEN morning_change IS NULL OR evening_change IS NULL THEN 'unknown'
            WHEN morning_change <= -0.5 AND evening_change >= 0.5 THEN 'origin'
            WHEN morning_change >= 0.5 AND evening_change <= -0.5 THEN 'destination'
            ELSE 'mixed' END AS commute_role
FROM (SELECT *, timezone('Europe/Lisbon', timezone('UTC', join_hour)) AS local_hour FROM changes)
GROUP BY station_id
