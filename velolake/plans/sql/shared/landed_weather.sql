SELECT CASE WHEN json_type(item, '$.dt') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.dt' AS BIGINT) END AS dt,
       item ->> '$.name' AS name,
       CASE WHEN json_type(item, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.main.temp' AS DOUBLE) END AS temp,
       CASE WHEN json_type(item, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.main.humidity' AS BIGINT) END AS humidity,
       CASE WHEN json_type(item, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.wind.speed' AS DOUBLE) END AS speed,
       CASE WHEN json_type(item, '$.weather') = 'ARRAY'
            THEN json_array_length(item, '$.weather')::INTEGER END AS conditions,
       item ->> '$.weather[0].main' AS weather_condition
FROM landed_elements
WHERE feed = 'weather'
