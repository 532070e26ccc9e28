WITH complete AS (
    SELECT *, (station_name, latitude, longitude, nb_docks) AS attributes
    FROM ranked_readings
    WHERE station_id IS NOT NULL AND observation_time IS NOT NULL AND station_name IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND nb_docks IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY station_id, observation_time)
), starts AS (
    SELECT *
    FROM complete
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY station_id ORDER BY observation_time)
)
SELECT station_id, (row_number() OVER timeline)::INTEGER AS version, station_name, latitude,
       longitude, nb_docks AS total_docks, observation_time AS valid_from,
       lead(observation_time) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY station_id ORDER BY observation_time)
