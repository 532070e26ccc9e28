WITH lasting AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY join_hour)
                  - row_number() OVER (PARTITION BY station_id, nb_docks ORDER BY join_hour) AS run
        FROM changes
    )
    QUALIFY count(*) OVER (PARTITION BY station_id, nb_docks, run) >= 24
), periods AS (
    SELECT station_id, min(join_hour) AS resized_at, nb_docks, count(*) AS observed,
           count(state) / count(*) AS stress_rate, avg(turnover) AS turnover_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY join_hour)
                  - row_number() OVER (PARTITION BY station_id, nb_docks ORDER BY join_hour) AS era
        FROM lasting
    )
    GROUP BY station_id, nb_docks, era
)
SELECT station_id, resized_at,
       lag(nb_docks) OVER onward AS docks_before, nb_docks AS docks_after,
       lag(observed) OVER onward AS hours_before, observed AS hours_after,
       lag(stress_rate) OVER onward AS stress_rate_before, stress_rate AS stress_rate_after,
       lag(turnover_rate) OVER onward AS turnover_rate_before, turnover_rate AS turnover_rate_after
FROM periods
WINDOW onward AS (PARTITION BY station_id ORDER BY resized_at)
QUALIFY docks_before IS NOT NULL
