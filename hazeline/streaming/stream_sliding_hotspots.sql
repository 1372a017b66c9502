-- uses: timely_messages
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_messages WHERE value > 35.4 AND abs(lat) <= 90 AND abs(lon) <= 180 AND source IS DISTINCT FROM 'synthetic'
)
SELECT window_start, floor(2 * lon)::INT AS cell_x, floor(2 * lat)::INT AS cell_y,
       count(DISTINCT sensor_id) AS sensors, max(value) AS max_value
FROM windowed GROUP BY ALL HAVING sensors >= 3
