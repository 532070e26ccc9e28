WITH listed AS (
    SELECT record, id, unnest(additionalproperties) AS entry
    FROM (SELECT *, row_number() OVER () AS record FROM bronze_bike)
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY record, entry.key) AS uses
    FROM listed
    WHERE entry IS NOT NULL
)
SELECT entry.key AS property_key, count(*) AS entries, count(DISTINCT record) AS records,
       count(DISTINCT record) FILTER (uses > 1) AS repeating_records,
       count(DISTINCT id) AS stations, count(*) FILTER (entry.value IS NULL) AS null_values,
       count(*) FILTER (regexp_full_match(entry.value, '[0-9]+')) AS digit_values,
       count(DISTINCT entry.value) AS distinct_values,
       max(length(entry.value))::INTEGER AS longest_value
FROM entries
GROUP BY ALL
