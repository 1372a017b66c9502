SELECT DISTINCT response_id, poll_id, source, page, fetched_at, CASE
    WHEN source NOT IN ('openaq', 'airnow', 'purpleair') THEN 'unknown_source'
    WHEN outcome <> 'ok' THEN 'failed'
    WHEN try(json_type(body, CASE source WHEN 'openaq' THEN '$.results' WHEN 'airnow' THEN '$' ELSE '$.data' END))
         IS DISTINCT FROM 'ARRAY' THEN 'unreadable' END AS problem
FROM feed_responses WHERE problem IS NOT NULL
