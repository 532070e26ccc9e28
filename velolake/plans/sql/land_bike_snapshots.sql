SELECT poll_id, district_id, strftime(run_ts, '%Y%m%d') AS ingest_date,
       strftime(run_ts, '%Y%m%dT%H%M%S') AS run_id,
       CASE WHEN landed THEN 'landed' WHEN accepted THEN 'superseded'
            WHEN status < 400 THEN 'not_json' ELSE 'http_error' END AS outcome,
       CASE WHEN landed AND json_type(body) = 'ARRAY'
            THEN json_array_length(body)::INTEGER END AS station_count
FROM attempts
WHERE feed = 'bike'
