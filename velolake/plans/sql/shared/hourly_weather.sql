SELECT * EXCLUDE (processed_at, recency),
       CASE WHEN weather_condition IN ('Rain', 'Drizzle', 'Snow', 'Thunderstorm') THEN 'adverse'
            WHEN weather_condition IS NOT NULL THEN 'fair' END AS kind
FROM ranked_weather
QUALIFY recency = max(recency) OVER (PARTITION BY join_hour)
