WITH periods AS (
    SELECT *, least(
        lead(observation_time) OVER (PARTITION BY station_id ORDER BY observation_time),
        observation_time + INTERVAL 3 HOUR
    ) AS ends
    FROM observations
), portions AS (
    SELECT *, observation_time::DATE + ahead::INTEGER AS service_date,
           epoch_us(least(ends, (service_date + 1)::TIMESTAMP))
               - epoch_us(greatest(observation_time, service_date::TIMESTAMP)) AS held
    FROM periods, range(2) AS dates(ahead)
)
SELECT station_id, service_date, sum(held) / 1e6 AS covered_seconds,
       sum(if(nb_bikes = 0, held, 0)) / 1e6 AS empty_seconds,
       sum(if(nb_bikes = nb_docks, held, 0)) / 1e6 AS full_seconds,
       sum(held::HUGEINT * nb_bikes) / sum(held) AS mean_bikes
FROM portions
WHERE held > 0
GROUP BY ALL
