SELECT *, date_trunc('hour', observation_time) AS join_hour,
       row_number() OVER (
           ORDER BY observation_time NULLS FIRST, city NULLS FIRST,
                    temperature_celsius NULLS FIRST, humidity_percent NULLS FIRST,
                    wind_speed_m_s NULLS FIRST, weather_condition NULLS FIRST
       ) AS recency
FROM weather_readings
