WITH RECURSIVE nodes AS (
    SELECT feed, poll_id, run_ts, '$' AS json_path, body AS node FROM attempts WHERE accepted
    UNION ALL
    SELECT feed, poll_id, run_ts,
           json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*'))
    FROM nodes
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT feed, json_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(*) AS occurrences, count(DISTINCT poll_id) AS payloads, min(run_ts) AS first_run,
       max(run_ts) AS last_run
FROM nodes
GROUP BY ALL
