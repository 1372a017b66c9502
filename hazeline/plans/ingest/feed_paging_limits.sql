WITH RECURSIVE pages AS (
    SELECT poll_id, source, page, row_limit,
           CASE WHEN outcome = 'ok' AND json_valid(body) THEN coalesce(json_array_length(body, CASE source
               WHEN 'openaq' THEN '$.results' WHEN 'airnow' THEN '$' ELSE '$.data' END), 0)::BIGINT END AS size
    FROM feed_responses WHERE source IN ('openaq', 'airnow', 'purpleair')
    QUALIFY row_number() OVER (PARTITION BY poll_id, source, page ORDER BY response_id DESC) = 1
), walk AS (
    SELECT poll_id, source, 0 AS step, 0 AS pages_used, 0::BIGINT AS taken, coalesce(sum(size), 0) AS offered,
           'limit' AS reason
    FROM pages GROUP BY poll_id, source
    UNION ALL
    SELECT w.poll_id, w.source, step + 1, pages_used + (size IS NOT NULL)::INT,
           taken + if(size IS NULL, 0, if(w.source = 'openaq', size, least(size, greatest(row_limit, 0)))), offered,
           CASE WHEN p.page IS NULL THEN 'missing' WHEN size IS NULL THEN 'failed'
                WHEN size < row_limit THEN 'short' ELSE 'limit' END
    FROM walk w LEFT JOIN pages p ON p.poll_id = w.poll_id AND p.source = w.source AND p.page = step + 1
    WHERE reason = 'limit' AND step < if(w.source = 'openaq', 6, 1)
)
SELECT poll_id, source, pages_used, taken AS records_taken, (offered - taken)::BIGINT AS records_left,
       reason AS stop_reason
FROM walk QUALIFY step = max(step) OVER (PARTITION BY poll_id, source)
