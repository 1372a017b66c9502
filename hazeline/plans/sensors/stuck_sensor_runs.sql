-- uses: usable_readings
WITH linked AS (
    SELECT *, coalesce(lag(value) OVER w = value AND ts <= lag(ts) OVER w + INTERVAL 2 HOUR, false) AS continues
    FROM usable_readings WHERE source IS NOT NULL WINDOW w AS (PARTITION BY source, sensor_id ORDER BY ts, id)
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY source, sensor_id ORDER BY ts, id) AS run FROM linked
)
SELECT first(id ORDER BY ts, id) AS first_id, source, sensor_id, value, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS readings
FROM numbered GROUP BY source, sensor_id, value, run HAVING max(ts) >= min(ts) + INTERVAL 6 HOUR
