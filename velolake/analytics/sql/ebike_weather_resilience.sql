WITH used AS (
    SELECT join_hour::DATE AS day, weather_class = 'adverse' AS adverse,
           sum(e_bike_departures) AS electric, sum(standard_departures) AS standard
    FROM changes_in_weather
    WHERE weather_class <> 'unknown' AND e_bike_change IS NOT NULL AND standard_change IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT left_out,
           (nullif(sum(electric) FILTER (adverse), 0)
            / nullif(sum(electric) FILTER (NOT adverse), 0))
           / (nullif(sum(standard) FILTER (adverse), 0)
              / nullif(sum(standard) FILTER (NOT adverse), 0)) AS ratio
    FROM (SELECT day AS left_out FROM used UNION SELECT NULL)
    LEFT JOIN used ON day IS DISTINCT FROM left_out
    GROUP BY left_out
)
SELECT (SELECT ratio FROM ratios WHERE left_out IS NULL) AS resilience, count(*) AS dates,
       CASE WHEN dates >= 2 AND count(ratio) = dates
            THEN sqrt((dates - 1) * var_pop(ratio)) END AS standard_error
FROM ratios
WHERE left_out IS NOT NULL
