SELECT station_id, join_hour, net_change, if(net_change > 0, 'delivery', 'collection') AS kind,
       previous_state IS NOT NULL AS was_stressed, (
           SELECT date_diff('hour', visit.join_hour, min(later.join_hour))::INTEGER
           FROM station_hours AS later
           WHERE later.station_id = visit.station_id AND later.state IS NOT NULL
             AND later.join_hour BETWEEN visit.join_hour AND visit.join_hour + INTERVAL 24 HOUR
       ) AS hours_to_stress
FROM changes AS visit
WHERE turnover >= 8 AND turnover >= nb_docks / 2
