SELECT station_id, count(*) AS observed_hours, sum(broken)::BIGINT AS broken_dock_hours,
       max(broken) AS max_broken, last(broken ORDER BY join_hour) AS last_broken,
       sum(broken) / sum(nb_docks) AS broken_share,
       count(*) FILTER (nb_empty_docks = 0 AND nb_bikes < nb_docks) AS hidden_full_hours
FROM (
    SELECT *, greatest(nb_docks::BIGINT - nb_bikes - nb_empty_docks, 0) AS broken
    FROM station_hours
    WHERE nb_docks > 0 AND nb_bikes >= 0 AND nb_empty_docks >= 0
)
GROUP BY station_id
