WITH days AS (
    SELECT station_id, join_hour::DATE AS service_date, count(*) AS observed_hours,
           first(nb_bikes ORDER BY join_hour) AS opening_bikes,
           last(nb_bikes ORDER BY join_hour) AS closing_bikes, min(nb_bikes) AS min_bikes,
           max(nb_bikes) AS max_bikes, coalesce(sum(turnover), 0)::BIGINT AS turnover
    FROM changes
    GROUP BY ALL
)
SELECT days.*,
       (sum(past.turnover) FILTER (past.service_date > days.service_date - 7))::BIGINT
           AS turnover_7d,
       max(past.turnover) FILTER (past.service_date = days.service_date - 7)
           AS turnover_week_before
FROM days
JOIN days AS past
  ON past.station_id = days.station_id
 AND past.service_date BETWEEN days.service_date - 7 AND days.service_date
GROUP BY ALL
