WITH runs AS (
    SELECT feed, run_ts, min(fetched_at) AS tried_at,
           min(fetched_at) FILTER (accepted) AS landed_at,
           floor((epoch_us(landed_at) - epoch_us(run_ts)) / 1e6)::BIGINT AS wait,
           count(*) FILTER (status IS NULL OR status >= 400) AS http_errors,
           count(*) FILTER (status < 400 AND NOT accepted) AS broken_bodies
    FROM attempts
    GROUP BY feed, district_id, run_ts
)
SELECT feed, run_ts::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (landed_at = tried_at) AS first_try_runs,
       count(*) FILTER (landed_at > tried_at) AS retried_runs,
       count(*) FILTER (landed_at IS NULL) AS lost_runs, sum(http_errors)::BIGINT AS http_errors,
       sum(broken_bodies)::BIGINT AS broken_bodies, avg(wait) AS mean_wait_seconds,
       max(wait) AS longest_wait_seconds
FROM runs
GROUP BY feed, run_date
