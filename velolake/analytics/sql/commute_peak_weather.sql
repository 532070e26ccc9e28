WITH periods AS (
    SELECT CASE WHEN isodow(local_hour) >= 6 THEN 'weekend'
                WHEN hour(local_hour) BETWEEN 7 AND 9 THEN 'am_peak'
                WHEN hour(local_hour) BETWEEN 16 AND 19 THEN 'pm_peak'
                ELSE 'off_peak' END AS period,
           weather_class, count(*) AS flow_hours, sum(departures)::BIGINT AS departures,
           avg(departures) AS departures_per_flow_hour
    FROM (
        SELECT *, timezone('Europe/Lisbon', timezone('UTC', join_hour)) AS local_hour
        FROM changes_in_weather
        WHERE net_change IS NOT NULL
    )
    GROUP BY ALL
)
SELECT periods.*,
       periods.departures_per_flow_hour / nullif(fair.departures_per_flow_hour, 0) AS ratio_to_fair
FROM periods
LEFT JOIN periods AS fair ON fair.period = periods.period AND fair.weather_class = 'fair'
