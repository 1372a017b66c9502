-- uses: usable_readings
WITH linked AS (
    SELECT *, lead(ts) OVER w AS next_ts,
           coalesce(lag(value) OVER w > 35.4 AND ts <= lag(ts) OVER w + INTERVAL 2 HOUR, false) AS continues
    FROM usable_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, id)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY sensor_id ORDER BY ts, id) AS episode,
           CASE WHEN next_ts IS NULL THEN 'open' WHEN next_ts <= ts + INTERVAL 2 HOUR THEN 'cleared' ELSE 'gap' END AS after
    FROM linked WHERE value > 35.4
)
SELECT first(id ORDER BY ts, id) AS first_id, sensor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
       max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_at, last(after ORDER BY ts, id) AS ending
FROM numbered GROUP BY sensor_id, episode
