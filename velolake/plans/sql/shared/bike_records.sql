SELECT 'bronze' AS origin, id, commonname, lat, lon, additionalproperties FROM bronze_bike
UNION ALL
SELECT 'polls', item ->> 'id', item ->> 'commonName',
       CASE WHEN json_type(item, 'lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'lat' AS DOUBLE) END,
       CASE WHEN json_type(item, 'lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'lon' AS DOUBLE) END,
       json_transform(
           item -> 'additionalProperties',
           '[{"key": "VARCHAR", "value": "VARCHAR", "modified": "VARCHAR"}]'
       )
FROM landed_elements
WHERE feed = 'bike'
