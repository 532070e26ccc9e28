SELECT origin, id AS station_id, commonname AS station_name, lat AS latitude, lon AS longitude,
       counters[1] AS nb_bikes, counters[2] AS nb_standard_bikes, counters[3] AS nb_e_bikes,
       counters[4] AS nb_empty_docks, counters[5] AS nb_docks,
       CASE WHEN regexp_full_match(stamp_text, '\d{4}-\d\d-\d\dT[\d:.]+Z?')
            THEN try_cast(rtrim(stamp_text, 'Z') AS TIMESTAMP)
            WHEN regexp_full_match(stamp_text, '\d{4}-\d\d-\d\dT[\d:.]+[+-]\d\d:\d\d')
            THEN make_timestamp(epoch_us(try_cast(stamp_text AS TIMESTAMPTZ)))
       END AS observation_time,
       TIMESTAMP '2024-12-01' AS processed_at, count_text, stamp_text
FROM (
    SELECT *, entries[1].value AS count_text, entries[1].modified AS stamp_text,
           [CASE WHEN regexp_full_match(entry.value, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                 THEN try_cast(trunc(try_cast(entry.value AS DOUBLE)) AS INTEGER) END
            FOR entry IN entries] AS counters
    FROM (
        SELECT *,
               [list_filter(additionalproperties, lambda entry: entry.key = wanted)[1]
                FOR wanted IN ['NbBikes', 'NbStandardBikes', 'NbEBikes', 'NbEmptyDocks', 'NbDocks']
               ] AS entries
        FROM bike_records
    )
)
