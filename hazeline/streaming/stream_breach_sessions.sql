-- uses: timely_messages
WITH linked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 1 HOUR, true) AS opens
    FROM (SELECT DISTINCT sensor_id, ts, value FROM timely_messages WHERE value > 35.4)
)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS breaches, max(value) AS peak_value
FROM (SELECT *, count_if(opens) OVER (PARTITION BY sensor_id ORDER BY ts) AS n FROM linked) GROUP BY sensor_id, n
