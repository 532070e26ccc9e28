SELECT zoom::INTEGER AS zoom,
       least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::BIGINT AS tile_x,
       floor((1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2 * 2 ** zoom)::BIGINT
           AS tile_y,
       count(DISTINCT station_id) AS stations, count(*) AS station_hours,
       coalesce(sum(turnover), 0)::BIGINT AS turnover,
       sum(nb_bikes) / nullif(sum(nb_docks), 0) AS occupancy
FROM changes
JOIN located USING (station_id), range(10, 17) AS zooms(zoom)
WHERE abs(latitude) <= 85
GROUP BY ALL
