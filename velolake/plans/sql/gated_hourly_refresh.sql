WITH moments AS (
    SELECT district_id,
           greatest(min(fetched_at) FILTER (feed = 'bike'),
                    min(fetched_at) FILTER (feed = 'weather')) AS ready_at
    FROM attempts
    WHERE accepted
    GROUP BY district_id, run_ts
    HAVING count(DISTINCT feed) = 2
), released AS (
    SELECT *, (SELECT min(ready_at) FROM moments
               WHERE district_id = own.district_id AND ready_at >= own.fetched_at) AS released_at
    FROM attempts AS own
    WHERE accepted
), decided AS (
    SELECT *, CASE WHEN released_at IS NULL THEN 'waiting'
                   WHEN row_number() OVER contenders = 1 THEN 'published'
                   ELSE 'superseded' END AS outcome
    FROM released
    WINDOW contenders AS (
        PARTITION BY feed, district_id, run_ts, released_at IS NULL
        ORDER BY fetched_at DESC, poll_id DESC
    )
), items AS (
    SELECT feed, poll_id,
           unnest(CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' ELSE [body] END) AS item
    FROM decided
    WHERE outcome = 'published'
), timed AS (
    SELECT feed, poll_id,
           list_filter(
               json_transform(
                   item -> 'additionalProperties', '[{"key": "VARCHAR", "modified": "VARCHAR"}]'
               ),
               lambda entry: entry.key = 'NbBikes'
           )[1].modified AS stamp,
           CASE WHEN feed = 'weather' AND json_type(item, '$.dt') IN ('BIGINT', 'UBIGINT')
                THEN try(make_timestamp(try_cast(item ->> '$.dt' AS BIGINT) * 1000000))
                WHEN feed = 'weather' THEN NULL
                WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT[\d:.]+Z?')
                THEN try_cast(rtrim(stamp, 'Z') AS TIMESTAMP)
                WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT[\d:.]+[+-]\d\d:\d\d')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
           END AS observed
    FROM items
)
SELECT feed, poll_id, district_id, run_ts, released_at, outcome,
       count(timed.poll_id) AS silver_rows, max(observed) AS last_observed
FROM decided LEFT JOIN timed USING (feed, poll_id)
GROUP BY ALL
