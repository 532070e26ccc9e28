WITH weights AS (
    SELECT station_id, latitude, longitude, avg(turnover) AS weight,
           least(ceil(4 / cos(radians(latitude))), 90000)::BIGINT AS reach
    FROM changes
    JOIN located USING (station_id)
    WHERE net_change IS NOT NULL
    GROUP BY ALL
), meridians AS (
    SELECT *, round(longitude / 0.002)::BIGINT + unnest(range(-reach, reach)) AS meridian
    FROM weights
), grid AS (
    SELECT *, round(latitude / 0.002)::BIGINT + north AS lat_index,
           (meridian + 269999) % 180000 - 89999 AS lon_index,
           round(2 * 6371000 * asin(sqrt(
               pow(sin(radians(lat_index * 0.002 - latitude) / 2), 2)
               + cos(radians(latitude)) * abs(cos(radians(lat_index * 0.002)))
                 * pow(sin(radians(lon_index * 0.002 - longitude) / 2), 2)
           ))) AS metres
    FROM meridians, range(-4, 5) AS steps(north)
)
SELECT lat_index, lon_index, count(*) AS stations,
       sum(weight * (1 - (metres / 500) ** 2) ** 2) AS intensity
FROM grid
WHERE metres < 500 AND abs(lat_index) <= 45000
GROUP BY ALL
