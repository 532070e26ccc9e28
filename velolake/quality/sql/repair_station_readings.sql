WITH graded AS (
    SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                       AND (latitude <> 0 OR longitude <> 0), false) AS is_placed
    FROM ranked_readings
), owners AS (
    SELECT station_name, latitude, longitude, min(station_id) AS owner
    FROM station_readings
    GROUP BY ALL
    HAVING count(DISTINCT station_id) = 1
), identified AS (
    SELECT graded.*, coalesce(station_id, owner) AS id
    FROM graded LEFT JOIN owners USING (station_name, latitude, longitude)
), evidence AS (
    SELECT DISTINCT station_id AS id, observation_time,
           max(recency) FILTER (station_name IS NOT NULL) OVER so_far AS name_row,
           max(recency) FILTER (is_placed) OVER so_far AS position_row,
           max(recency) FILTER (nb_docks IS NOT NULL) OVER so_far AS docks_row
    FROM graded
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY station_id ORDER BY observation_time)
), solved AS (
    SELECT own.*, name_row, position_row, docks_row,
           [coalesce(nb_bikes, nb_standard_bikes::BIGINT + nb_e_bikes),
            coalesce(nb_standard_bikes, nb_bikes::BIGINT - nb_e_bikes),
            coalesce(nb_e_bikes, nb_bikes::BIGINT - nb_standard_bikes)] AS terms,
           list_count([nb_bikes, nb_standard_bikes, nb_e_bikes]) = 2
               AND list_min(terms) >= 0 AND list_max(terms) < 2147483648 AS is_solved
    FROM identified AS own
    ASOF LEFT JOIN evidence
        ON own.id = evidence.id AND own.observation_time >= evidence.observation_time
)
SELECT own.id AS station_id, coalesce(named.station_name, own.station_name) AS station_name,
       coalesce(placed.latitude, own.latitude) AS latitude,
       coalesce(placed.longitude, own.longitude) AS longitude,
       if(is_solved, terms[1], own.nb_bikes)::INTEGER AS nb_bikes,
       if(is_solved, terms[2], own.nb_standard_bikes)::INTEGER AS nb_standard_bikes,
       if(is_solved, terms[3], own.nb_e_bikes)::INTEGER AS nb_e_bikes,
       own.nb_empty_docks, coalesce(sized.nb_docks, own.nb_docks) AS nb_docks,
       own.observation_time, own.processed_at,
       concat_ws(',', if(own.id IS DISTINCT FROM own.station_id, 'id', NULL),
                 if(named.recency > 0, 'name', NULL), if(placed.recency > 0, 'position', NULL),
                 if(sized.recency > 0, 'docks', NULL), if(is_solved, 'count', NULL)) AS repairs
FROM solved AS own
LEFT JOIN graded AS named ON named.recency = if(own.station_name IS NULL, name_row, NULL)
LEFT JOIN graded AS placed ON placed.recency = if(own.is_placed, NULL, position_row)
LEFT JOIN graded AS sized ON sized.recency = if(own.nb_docks IS NULL, docks_row, NULL)
