WITH RECURSIVE stressed AS MATERIALIZED (
    SELECT station_id, join_hour, state, row_number() OVER (ORDER BY join_hour, station_id) AS node
    FROM station_hours
    JOIN located USING (station_id)
    WHERE state IS NOT NULL
), links AS MATERIALIZED (
    SELECT own.node, other.node AS other_node
    FROM stressed AS own
    JOIN distances ON distances.station_id = own.station_id AND distance_m <= 500
    JOIN stressed AS other ON other.station_id = other_id AND other.state = own.state
    WHERE abs(date_diff('hour', own.join_hour, other.join_hour)) <= 1
), reached AS (
    SELECT node AS origin, node FROM links GROUP BY node HAVING min(other_node) = node
    UNION
    SELECT origin, other_node FROM reached JOIN links USING (node) WHERE other_node > origin
)
SELECT min(join_hour) AS first_hour, first(station_id ORDER BY node) AS first_station_id, state,
       max(join_hour) AS last_hour, count(DISTINCT station_id) AS stations,
       count(*) AS station_hours
FROM (SELECT node, min(origin) AS outbreak FROM reached GROUP BY node)
JOIN stressed USING (node)
GROUP BY outbreak, state
HAVING stations >= 2
