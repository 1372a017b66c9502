-- uses: feed_records
WITH expected AS (
    SELECT DISTINCT poll_id, unnest(['openaq', 'airnow', 'purpleair']) AS source FROM feed_responses
), counted AS (
    SELECT poll_id, source, count(record_no) AS live_rows,
           count(record_no) FILTER (lat IS NULL OR lon IS NULL) AS no_coordinates,
           count(record_no) FILTER (value = 0) AS zero_values, count(record_no) FILTER (value IS NULL) AS garbled,
           first(sensor_id ORDER BY page, response_id, record_no) AS sample_sensor_id
    FROM expected LEFT JOIN feed_records USING (poll_id, source) GROUP BY ALL
)
SELECT poll_id, source,
       CASE WHEN NOT EXISTS (FROM feed_responses f
                             WHERE f.poll_id = c.poll_id AND f.source = c.source AND outcome <> 'no_key') THEN 'SKIP'
            WHEN live_rows = 0 OR garbled > 0 THEN 'FAIL'
            WHEN no_coordinates > 0 OR zero_values > 0 THEN 'WARN' ELSE 'PASS' END AS status,
       live_rows, no_coordinates, zero_values, sample_sensor_id
FROM counted c
