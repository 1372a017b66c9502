-- uses: usable_readings
WITH earlier AS (
    SELECT a.id AS alert_id, r.id, r.ts, r.value, epoch_us(a.ts) - epoch_us(r.ts) <= 6 * 3600000000 AS recent
    FROM alerts a LEFT JOIN usable_readings r ON r.sensor_id = a.sensor_id AND r.ts < a.ts
)
SELECT alert_id, arg_max(id, (ts, id)) AS last_id, max(ts) AS last_ts, arg_max(value, (ts, id)) AS last_value,
       count(*) FILTER (recent) AS readings_6h, avg(value) FILTER (recent) AS avg_6h
FROM earlier GROUP BY ALL
