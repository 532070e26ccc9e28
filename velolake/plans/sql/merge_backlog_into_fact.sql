WITH backlog AS (
    SELECT * EXCLUDE (processed_at), date_trunc('hour', observation_time) AS join_hour
    FROM flat_backlog
    QUALIFY row_number() OVER (
        PARTITION BY station_id, join_hour
        ORDER BY observation_time DESC, station_name DESC, latitude DESC, longitude DESC,
                 nb_bikes DESC, nb_standard_bikes DESC, nb_e_bikes DESC, nb_empty_docks DESC,
                 nb_docks DESC
    ) = 1
), applied AS (
    SELECT backlog.*, if(published.found, 'updated', 'inserted') AS action
    FROM backlog
    LEFT JOIN (SELECT *, true AS found FROM last_of_hour) AS published
      ON published.station_id IS NOT DISTINCT FROM backlog.station_id
     AND published.join_hour IS NOT DISTINCT FROM backlog.join_hour
    WHERE published.found IS NULL OR backlog.observation_time > published.observation_time
), merged AS (
    SELECT * FROM applied
    UNION ALL
    SELECT *, 'kept'
    FROM last_of_hour AS published
    ANTI JOIN applied
      ON published.station_id IS NOT DISTINCT FROM applied.station_id
     AND published.join_hour IS NOT DISTINCT FROM applied.join_hour
)
SELECT station_id, join_hour, observation_time AS exact_observation_time, nb_bikes AS total_bikes,
       nb_standard_bikes, nb_e_bikes, nb_empty_docks,
       if(nb_docks = 0, 0, round(nb_bikes / nb_docks * 100, 2)) AS utilization_pct,
       coalesce(nb_bikes = 0, false) AS is_station_empty,
       coalesce(nb_bikes = nb_docks, false) AS is_station_full, action
FROM merged
